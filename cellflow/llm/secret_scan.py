"""Secrets in whole texts: known forms, and strings that look random.

Known forms are an assignment to a name such as ``password`` or ``api_key``,
an access key, and a long run of hex digits.  Anything else is judged by two
character Markov models, one of random strings and one of ordinary words and
identifiers: a long token whose log-likelihood ratio per character favours
the random model is reported too.

The models are trained from labelled samples: the values that the known forms
find are the random strings, and the tokens of the texts outside such values
are the ordinary ones.  Transition counts cover the whole corpus; each task
sends one small table of counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
#: Tokens that the models judge, and the log-likelihood ratio per character from which one is reported.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIN_RATIO = 1.0
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(CHARACTERS) + 1


def _state_table() -> np.ndarray:
    table = np.zeros(256, np.int32)
    for i, c in enumerate(CHARACTERS, 1):
        table[ord(c)] = i
    return table


_STATE = _state_table()


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms in ``text``, in order; offsets count code points."""
    found = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _states(text: str) -> np.ndarray:
    return _STATE[np.frombuffer(text.encode("latin-1", "replace").replace(b"?", b" "), np.uint8)]


def _transitions(text: str) -> np.ndarray:
    s = _states(text)
    return np.bincount(s[:-1] * STATES + s[1:], minlength=STATES * STATES)


def _secret_part(text: str, start: int, kind: int, end: int) -> str:
    return ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ordinary, random = np.zeros(STATES * STATES, np.int64), np.zeros(STATES * STATES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            if text:
                at, rest = 0, []
                for start, kind, end in known_spans(text):
                    random += _transitions(f" {_secret_part(text, start, kind, end)} ")
                    rest.append(text[at : max(at, start)])
                    at = max(at, end)
                ordinary += _transitions(f" {' '.join([*rest, text[at:]])} ")
    cells = np.arange(STATES * STATES)
    yield pd.concat(
        pd.DataFrame({"secret": label, "cell": cells[n > 0], "n": n[n > 0]}) for label, n in ((True, random), (False, ordinary))
    )


def train(texts: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of each character transition, from all of ``texts``."""
    counts = texts.select("text").mapInPandas(_count, "secret boolean, cell int, n long")
    counts = counts.groupBy("secret", "cell").agg(F.sum("n").alias("n")).toPandas()
    logs = []
    for secret in (True, False):
        n = np.ones(STATES * STATES)  # a transition never seen has some probability in either model
        part = counts[counts.secret == secret]
        n[part.cell.to_numpy(dtype=np.int64)] += part.n.to_numpy()
        n = n.reshape(STATES, STATES)
        logs.append(np.log(n / n.sum(axis=1, keepdims=True)))
    return (logs[0] - logs[1]).ravel()


def random_spans(text: str, ratios: np.ndarray, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Tokens outside the ``taken`` spans (in order) that the random model explains better."""
    found = []
    at = reach = 0  # spans walked past, and the furthest end among them
    for m in CANDIDATE.finditer(text):
        token = m[0]
        if token.isalpha() and (token.islower() or token[1:].islower() or token.isupper()):
            continue  # a plain word, however long
        s = _states(token)
        if ratios[s[:-1] * STATES + s[1:]].mean() >= MIN_RATIO:
            while at < len(taken) and taken[at][0] < m.end():
                reach = max(reach, taken[at][2])
                at += 1
            if reach <= m.start():
                found.append((m.start(), 3, m.end()))
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def with_secrets(texts: DataFrame, ratios: np.ndarray) -> DataFrame:
    """One row per row of ``texts`` (doc_id, text) with the secrets found.

    Returns doc_id, the number of spans of each known form, the digest of the
    known spans, and ``spans``: every span as kind:start:end, by start.  NULL
    and empty texts have none; repeated rows give repeated rows.
    """
    shape = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    @F.pandas_udf(shape)
    def scanned(text: pd.Series) -> pd.DataFrame:
        rows = []
        for t in text:
            t = t or ""
            known = known_spans(t)
            counts = [sum(kind == k for _, kind, _ in known) for k in range(3)]
            digest = hashlib.sha256(_joined(known).encode()).hexdigest()
            rows.append((*counts, digest, _joined(known + random_spans(t, ratios, known))))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return texts.select("doc_id", scanned("text").alias("_found")).select("doc_id", "_found.*")
