"""Byte offsets of text logs, and landing them more than once.  All log lines are made up for the tests."""

from __future__ import annotations

import os

import pytest

from adrates.plans.forecast import seasonal_forecast

FILES = {
    "plain": b"one\ntwo\n" * 40,
    "odd": b"\n\r\n  blank before\r\n\xc3\xa9\xe6\x97\xa5 caf\xc3\xa9\n\n\tlast without an end",
    "marked": b"\xef\xbb\xbffirst\nsecond\n\xef\xbb\xbfthird\n",
    "marked and open": b"\xef\xbb\xbfonly",
    "empty": b"",
}


def _lines(content: bytes) -> dict[int, str]:
    found, at = {}, 0
    for line in content.removesuffix(b"\n").split(b"\n") if content else []:
        found[at] = line.decode()
        at += len(line) + 1
    return found


def _deliver(root: str, delivery: int, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        folder = f"{root}/delivery={delivery}/log_file={name}"
        os.makedirs(folder)
        with open(f"{folder}/part.txt", "wb") as file:
            file.write(content)


def test_small_categories_follow_the_common_day(spark):
    rows = [("big", h, 600 * (h + 1)) for h in range(24)] + [("small", 3, 6), (None, 5, 12)]
    found = seasonal_forecast(spark.createDataFrame(rows, "category string, hour_of_day int, impressions long"), days=6).collect()
    by_category = {c: {r["hour_of_day"]: r["expected_impressions"] for r in found if r["category"] == c} for c in ("big", "small", None)}
    assert all(len(hours) == 24 and min(hours.values()) >= 0 for hours in by_category.values())
    assert sum(by_category["small"].values()) == pytest.approx(1) and sum(by_category[None].values()) == pytest.approx(2)
    assert by_category["small"][23] > by_category["small"][0]
    assert by_category["big"][23] == pytest.approx(2400, rel=0.01)
