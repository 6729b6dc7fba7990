"""Language identification of whole texts.

A sparse multinomial logistic regression over TF-IDF weighted character
n-grams.  It is trained with follow-the-regularised-leader updates, whose L1
part keeps weights of uninformative n-grams at exactly zero and whose L2 part
bounds the rest, and its probabilities are then calibrated with a temperature.

Letters are lower-cased; everything else counts as a word gap, so digits,
markup and punctuation carry no signal.  n-grams of 1 to 3 characters are
hashed to ``BUCKETS`` columns, which bounds the model whatever the corpus.

Scale.  Document frequencies are counted over every training text, as one
partial sum per task.  Only the fit itself uses a bounded sample of labelled
rows (``sample`` texts), which the Spark driver holds as sparse vectors.  It is
shared out evenly among the languages, so a rare one is learnt at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
SAMPLE = 4_000
#: Texts that each language gives at least, if it has as many; with over SAMPLE / LEAST languages the sample grows.
LEAST = 50
#: Letters of the short second example that each sampled text gives, so the
#: model also learns from texts of a few words.
SHORT = 40
EPOCHS, ALPHA, BETA, L1, L2 = 3, 0.3, 1.0, 0.02, 0.1
UNKNOWN = "und"

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 for anything else."""
    global _letters
    if _letters is None:
        table = np.zeros(0x110000, np.uint32)
        for c in map(chr, range(0x110000)):
            if c.isalpha():
                table[ord(c)] = ord(c.lower()[0])
        _letters = table
    return _letters


def letter_codes(text: str | None) -> np.ndarray:
    """Lower-case letters of ``text`` with one 0 before, between and after its words; empty without letters."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letter_table()[points]
    if not codes.any():
        return np.empty(0, np.uint32)
    codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
    return codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]


def ngram_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text (column, dampened count)."""
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.float32)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[1:] * np.uint32(0xC2B2AE35)
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0x27D4EB2F) + codes[2:] * np.uint32(0x165667B1)
    counts = np.zeros(BUCKETS, np.int64)
    for grams in (one, two, three):
        counts += np.bincount((grams ^ (grams >> np.uint32(16))) & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    columns = np.flatnonzero(counts)
    return columns, np.log1p(counts[columns]).astype(np.float32)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            columns, _ = ngram_counts(letter_codes(text))
            seen[columns] += 1
            texts += bool(len(columns))
    columns = np.flatnonzero(seen)
    yield pd.DataFrame({"column": np.append(columns, -1), "n": np.append(seen[columns], texts)})


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sparse vectors as bytes: as arrays, each number would become an object on the Spark driver."""
    for batch in batches:
        rows = []
        for text, lang in zip(batch["text"], batch["lang"]):
            codes = letter_codes(text)
            for piece in (codes, codes[:SHORT]):
                columns, counts = ngram_counts(piece)
                if len(columns):
                    rows.append((lang, columns.astype(np.int32).tobytes(), counts.tobytes()))
        yield pd.DataFrame(rows, columns=["lang", "columns", "counts"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Weights per (n-gram column, language), IDF weights and the temperature."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((BUCKETS, len(languages)), np.float32)

    def vector(self, columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = counts * self.idf[columns]
        return x / max(float(np.sqrt(x @ x)), 1e-12)

    def fit(self, examples: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        """Follow the regularised leader over the examples, then set the temperature on every fifth one."""
        vectors = [(label, columns, self.vector(columns, counts)) for label, columns, counts in examples]
        held = vectors[::5] if len(vectors) >= 50 else vectors
        fitted = [v for i, v in enumerate(vectors) if i % 5] if len(vectors) >= 50 else vectors
        z = np.zeros_like(self.weights, np.float64)
        n = np.zeros_like(z)

        def leader(zc: np.ndarray, nc: np.ndarray) -> np.ndarray:
            shrunk = np.sign(zc) * np.maximum(np.abs(zc) - L1, 0)
            return -shrunk / ((BETA + np.sqrt(nc)) / ALPHA + L2)

        order = np.random.default_rng(3)
        for _ in range(EPOCHS):
            for i in order.permutation(len(fitted)):
                label, columns, x = fitted[i]
                zc, nc = z[columns], n[columns]
                w = leader(zc, nc)
                error = _softmax(x @ w)
                error[label] -= 1
                g = x[:, None] * error
                grown = nc + g * g
                z[columns] = zc + g - (np.sqrt(grown) - np.sqrt(nc)) / ALPHA * w
                n[columns] = grown
        self.weights = leader(z, n).astype(np.float32)
        scores = np.array([x @ self.weights[columns] for _, columns, x in held])
        truth = np.array([label for label, _, _ in held])
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        self.temperature = float(min(np.geomspace(0.02, 5, 60), key=loss))

    def predict(self, text: str | None) -> tuple[str, float]:
        columns, counts = ngram_counts(letter_codes(text))
        if not len(columns) or not self.languages:
            return UNKNOWN, 0.0
        p = _softmax(self.vector(columns, counts) @ self.weights[columns] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _even_share(counts: dict[str, int], sample: int) -> int:
    """How many texts a language gives at most, so that all together give about ``sample``."""
    left = sample
    for i, n in enumerate(sorted(counts.values())):
        share = left // (len(counts) - i)
        if n > share:
            return max(LEAST, share)
        left -= n
    return max([LEAST, *counts.values()])


def train(texts: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model from the rows of ``texts`` (key, text, lang) that have a language.

    ``key`` picks the sample: about ``sample`` rows, the same ones on each run.
    Languages with few texts give all of them, the others about equally many.
    """
    labelled = texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = labelled.select("text").mapInPandas(_document_frequencies, "column long, n long")
    counted = counted.groupBy("column").agg(F.sum("n").alias("n")).toPandas().set_index("column")["n"]
    total = int(counted.get(-1, 0))
    seen = np.zeros(BUCKETS)
    counted = counted[counted.index >= 0]
    seen[counted.index.to_numpy(dtype=np.int64)] = counted.to_numpy()
    idf = (np.log((1 + total) / (1 + seen)) + 1).astype(np.float32)
    counts = dict(map(tuple, labelled.groupBy("lang").count().collect()))  # a row per language
    most = _even_share(counts, sample)
    parts = [F.lit(x) for lang, n in counts.items() if n > most for x in (lang, int(most / n * (1 << 40)) + 1)]
    part = F.coalesce(F.element_at(F.create_map(*parts), F.col("lang")), F.lit(1 << 40)) if parts else F.lit(1 << 40)
    picked = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < part)
    rows = picked.select("text", "lang").mapInPandas(_examples, "lang string, columns binary, counts binary")
    rows = sorted((r["lang"], bytes(r["columns"]), bytes(r["counts"])) for r in rows.collect())
    languages = sorted({lang for lang, _, _ in rows})
    model = LanguageModel(languages, idf)
    if languages:
        model.fit([(languages.index(x), np.frombuffer(c, np.int32), np.frombuffer(v, np.float32)) for x, c, v in rows])
    return model


def language(text: Column, model: LanguageModel) -> Column:
    """The language of ``text`` as a struct of lang_pred and score; see :func:`with_language`."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(text: pd.Series) -> pd.DataFrame:
        found = [model.predict(x) for x in text]
        return pd.DataFrame({"lang_pred": [x for x, _ in found], "score": [s for _, s in found]})

    return predicted(text)


def with_language(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``texts`` with lang_pred and score (the calibrated probability of that language).

    A NULL text, a text without letters, and every text when the model knows
    no language get ``und`` with score 0.  Existing columns of those names are
    replaced; repeated rows give repeated rows.
    """
    kept = [c for c in texts.columns if c.lower() not in ("lang_pred", "score")]
    return texts.select(*kept, language(F.col("text"), model).alias("_found")).select(*kept, "_found.lang_pred", "_found.score")
