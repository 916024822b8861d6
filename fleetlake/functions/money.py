"""Rupiah amounts as text: two number formats and Indonesian number words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian words for 0 to 11; 0 is written as nothing.
BASE_WORDS = ["", "satu", "dua", "tiga", "empat", "lima", "enam", "tujuh", "delapan",
              "sembilan", "sepuluh", "sebelas"]

TOO_LARGE = "angka terlalu besar"


def _word(n: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(w) for w in BASE_WORDS]), (n + 1).cast("int"))


def _below_thousand(g: Column) -> Column:
    """Words of 0..999."""
    h, r = F.floor(g / 100), F.pmod(g, F.lit(100))
    hundreds = F.when(h == 0, F.lit("")).when(h == 1, F.lit("seratus")).otherwise(
        F.concat(_word(h), F.lit(" ratus"))
    )
    rest = (
        F.when(r < 12, _word(r))
        .when(r < 20, F.concat(_word(r - 10), F.lit(" belas")))
        .otherwise(F.concat(_word(F.floor(r / 10)), F.lit(" puluh "), _word(F.pmod(r, F.lit(10)))))
    )
    return F.concat_ws(" ", hundreds, rest)


def number_words(n: Column) -> Column:
    """Indonesian words for a whole number, single-spaced; null for negatives."""
    millions = F.floor(n / 1_000_000)
    thousands = F.pmod(F.floor(n / 1000), F.lit(1000))
    units = F.pmod(n, F.lit(1000))
    mil = F.when(millions == 0, F.lit("")).otherwise(F.concat(_below_thousand(millions), F.lit(" juta")))
    tho = F.when(thousands == 0, F.lit("")).when(thousands == 1, F.lit("seribu")).otherwise(
        F.concat(_below_thousand(thousands), F.lit(" ribu"))
    )
    words = F.concat_ws(" ", mil, tho, _below_thousand(units))
    words = F.when(n >= 1_000_000_000, F.lit(TOO_LARGE)).otherwise(words)
    return F.when(n >= 0, F.trim(F.regexp_replace(words, r"\s+", " ")))


def amount_words(amount: Column) -> Column:
    """Words of the amount truncated to whole rupiah, followed by 'rupiah'."""
    w = number_words(amount.cast("long"))
    return F.when(w.isNotNull(), F.trim(F.concat(w, F.lit(" rupiah"))))


def rupiah_rounded(amount: Column) -> Column:
    """'Rp ' and the amount rounded half-even, comma-grouped: 'Rp 1,400,001'."""
    return F.concat(F.lit("Rp "), F.format_number(F.bround(amount, 0), 0))


def rupiah_dotted(amount: Column) -> Column:
    """'Rp ' and the amount truncated, dot-grouped: 'Rp 1.400.000'."""
    return F.concat(F.lit("Rp "), F.translate(F.format_number(amount.cast("long"), 0), ",", "."))
