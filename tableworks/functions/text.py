"""Search vectors: tokenise, lower-case, drop stop words, stem, de-duplicate, sort.

Tokenising, case folding, stop-word removal, de-duplication and sorting are
native Spark expressions. Only the stemming of Cyrillic tokens runs in
Python, as an Arrow-batched Pandas UDF: each note sends its distinct words
once, and a per-worker cache stems each distinct word once per Python worker.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from tableworks.functions.russian_stem import STOP_WORDS, stem

# A token is a maximal run of Unicode letters and digits.
TOKEN = r"[\p{L}\p{N}]+"
CYRILLIC = r"\p{IsCyrillic}"
CONFIGS = ("russian", "simple")


@lru_cache(maxsize=1 << 18)
def _stem(word: str) -> str:
    return stem(word)


@pandas_udf(ArrayType(StringType()))
def stem_words(words: pd.Series) -> pd.Series:
    """Snowball Russian stem of every word of each array."""
    return words.map(lambda ws: None if ws is None else [_stem(w) for w in ws])


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` with 'ё' folded to 'е'; NULL for NULL text."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN), 0),
                       lambda t: F.translate(F.lower(t), "ё", "е"))


def search_vector(text: Column | str, config: str = "russian") -> Column:
    """Sorted distinct lexemes of ``text``.

    ``russian`` drops Snowball stop words and stems tokens holding a Cyrillic
    letter (others, such as Latin words and numbers, stay lower-cased);
    ``simple`` only lower-cases. Empty text gives an empty array, NULL text NULL.
    """
    if config not in CONFIGS:
        raise ValueError(f"config must be one of {CONFIGS}")
    t = F.col(text) if isinstance(text, str) else text
    words = tokens(t)
    if config == "russian":
        words = F.array_except(words, F.array(*[F.lit(w) for w in STOP_WORDS]))
        cyr = F.array_distinct(F.filter(words, lambda w: w.rlike(CYRILLIC)))
        other = F.filter(words, lambda w: ~w.rlike(CYRILLIC))
        words = F.concat(stem_words(cyr), other)
    return F.array_sort(F.array_distinct(words))
