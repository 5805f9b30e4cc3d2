"""Cleaning of device location fixes into distinct (device, city) pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casewatch.functions.columns import drop_last_char, non_blank


def clean_distinct_pairs(df: DataFrame, id_col: str, label_col: str, out_label: str,
                         keys: Sequence[str] = (), drop_last: int = 1) -> DataFrame:
    """Distinct (keys…, id, label) with blank IDs dropped and the label's last
    character cut (a city's 市 suffix), blank labels dropped afterwards.

    Spaces are content: a device ID of one space is kept, and ``'杭州市 '``
    becomes ``'杭州市'``. One-character labels vanish. The de-duplication is a
    hash aggregate, combined map-side before the shuffle.
    """
    trimmed = df.where(non_blank(id_col)).select(*keys, id_col, drop_last_char(label_col, drop_last).alias(out_label))
    return trimmed.where(non_blank(out_label)).distinct()
