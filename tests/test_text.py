"""Place-name normalisation on edge-case spellings."""

from __future__ import annotations

import unicodedata

from starwright.functions.text import normalise_place, pack_id, trim_spaces, unpack_id


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_trim_spaces_keeps_tabs_and_null(spark):
    values = ["  a b  ", " x　", "\tkeep\t", None, ""]
    assert _apply(spark, trim_spaces, values) == ["a b", "x", "\tkeep\t", None, ""]


def test_normalise_place_strips_accents_and_case(spark):
    decomposed = unicodedata.normalize("NFD", "São João")
    values = [" São Paulo ", "BRASÍLIA", decomposed, "sÃ£o", "£ondon", None]
    expected = ["sao paulo", "brasilia", "sao joao", "sa£o", "£ondon", None]
    assert _apply(spark, normalise_place, values) == expected


def test_packed_ids_take_half_the_bytes_and_come_back(spark):
    ids = ["0123456789abcdef" * 2, "f" * 32]
    others = ["F" * 32, "f" * 32 + "\n", "0" * 31 + "g", "0" * 16, "a" * 15, "a" * 17, "é" * 8, "a\0", "", None]
    assert [len(packed) for packed in _apply(spark, pack_id, ids)] == [16, 16]
    assert len(set(map(bytes, _apply(spark, pack_id, ids + others[:-1])))) == len(ids + others) - 1
    assert _apply(spark, lambda s: unpack_id(pack_id(s)), ids + others) == ids + others
