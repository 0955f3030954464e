"""Language identification by compression: the language whose examples compress a text best."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .compression import Dictionaries, example_bytes, labelled_sample

#: The language of texts that have none or can't be told.
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


class LanguageModel:
    """One dictionary a language, at most ``examples * example_chars`` characters each."""

    def __init__(self, contents: dict[str, bytes], level: int = 6):
        self.contents, self.level = dict(sorted(contents.items())), level

    @classmethod
    def learn(cls, docs: DataFrame, examples: int = 256, example_chars: int = 500, seed: int = 1,
              doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
        """Learn from a bounded sample of the documents with a language: ``examples`` texts of each."""
        labels = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("label"))
        return cls(example_bytes(labelled_sample(docs, labels, examples, seed, doc_id, text), example_chars))

    def predict(self, text: Column, least_margin: float = 0.0) -> Column:
        """A struct ``lang, score`` for a whole text.

        ``score`` (0 to 1) is how clearly the language leads the others. Null texts,
        texts without a letter and those where the second language needs less than
        ``least_margin`` more bytes, relative to the first, are ``und``; without any
        learned language all texts are. Ties go to the first language by name.
        """
        names, contents, level = list(self.contents), list(self.contents.values()), self.level

        @F.pandas_udf("lang string, score double")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            dictionaries = Dictionaries(contents, level)

            def judge(text: str | None) -> tuple[str, float]:
                if not text or not names or not LETTER.search(text):
                    return UNDETERMINED, 0.0
                sizes = dictionaries.sizes(text)
                least = min(sizes)
                score = 1 / sum(math.exp((least - s) / 4) for s in sizes)
                second = sorted(sizes)[1] if len(sizes) > 1 else math.inf
                return (names[sizes.index(least)] if second >= least * (1 + least_margin) else UNDETERMINED), score

            for batch in batches:
                yield pd.DataFrame([judge(t) for t in batch], columns=["lang", "score"])

        return predicted(text)
