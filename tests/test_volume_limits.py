"""Learned daily limits: worked limits on made-up rows, no look ahead, and quality on the sample tables."""

import math

import pytest

from casewatch.plans.traffic import ip_volume_limits, volume_limits_quality
from tests.fixtures import write_sources


def limits(spark, rows):
    folder = write_sources(spark, {"ip_series": rows})
    return {(r.src_ip, r.event_date): r for r in ip_volume_limits(spark, folder).collect()}


def test_limits_follow_from_earlier_days_only(spark):
    # One address learned from: 9 orders on its first day, then 19, so margins are ln 10 without history and ln 2 after one day.
    learned = [("a", "20260901", "9"), ("a", "20260902", " 0019 "), ("a", "20260902", "7"), ("a", "20260902", "7"), ("a", "20260902", "\\N")]
    later = [("b", "20261001", "99"), ("b", "20261002", "250"), ("b", "20261003", None), ("c", "20261002", "3")]
    found = limits(spark, learned + later)
    assert set(found) == {("b", "20261001"), ("b", "20261002"), ("c", "20261002")}
    first, second = found["b", "20261001"], found["b", "20261002"]
    assert (first.orders, first.is_surge, second.is_surge) == (99, True, True)
    assert first.upper_limit == pytest.approx(9) and second.upper_limit == pytest.approx(199)
    changed = limits(spark, learned + [("b", "20261001", "99"), ("b", "20261002", "1"), ("b", "20261003", "5000")] + learned)
    assert changed["b", "20261002"].upper_limit == second.upper_limit and not changed["b", "20261002"].is_surge


def test_nothing_learned_and_empty_series(spark):
    assert limits(spark, [("a", "20261005", "1")])["a", "20261005"].upper_limit == pytest.approx(math.exp(math.log(1.5)) - 1)
    assert limits(spark, []) == {}


def test_quality_on_later_days(spark, sf001):
    ip_volume_limits(spark, sf001)
    quality = volume_limits_quality(spark, sf001).first()
    assert quality.days >= 500 and 0.01 <= quality.surge_rate <= 0.1
    assert quality.model_loss < 0.95 * quality.peak_loss
