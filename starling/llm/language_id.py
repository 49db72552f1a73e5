"""Language identification by error-correcting output codes.

Every language gets a codeword of +1 and -1.  One binary classifier per bit,
a logistic regression on hashed byte n-grams, predicts that bit of a text's
codeword.  Decoding weighs each bit's logistic loss by how reliable the bit
was for that language in training, and takes the codeword with the least
loss, so a few wrong bits do not change the answer.  A text whose two best
codewords are almost equally far away is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.features import (
    descend,
    held_out,
    in_blocks,
    ngram_features,
    pick_rows,
    training_vectors,
)

DIMS, ORDERS = 4096, (2, 3)
#: Most documents per language that the classifiers learn from.
PER_LANGUAGE = 1000
UNDETERMINED = "und"
#: Least lead of the best codeword over the next, as a share of probability.
MIN_LEAD = 0.2
LETTER = regex.compile(r"\p{L}")


def codewords(n: int) -> np.ndarray:
    """Codewords of ``n`` languages, one row each.

    Up to five languages get every distinct split of the languages in two as
    a bit.  More languages get the random code with the largest least
    distance between two codewords among many drawn.
    """
    if not n:
        return np.ones((0, 0))
    if n <= 5:
        splits = np.arange(2 ** (n - 1) - 1)
        rest = (splits[None, :] >> np.arange(n - 1)[:, None]) & 1
        return np.vstack([np.ones((1, splits.size)), 2.0 * rest - 1])
    draw, bits = np.random.default_rng(11), int(np.ceil(10 * np.log2(n)))
    tried = []
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (n, bits))
        near = code @ code.T - 2 * bits * np.eye(n)
        tried.append((near.max(), np.abs(code.sum(0)).max() == n, code))
    return min(tried, key=lambda t: t[:2])[2]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray          # language x bit, +1 or -1
    trust: np.ndarray         # language x bit, rows add up to the number of bits
    weights: np.ndarray       # (feature + intercept) x bit

    def decode(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, probability and lead over the next language of each text."""
        known = np.array([bool(t and LETTER.search(t)) for t in texts], bool)
        best, score = np.zeros(len(texts), int), np.zeros(len(texts))
        lead = np.zeros(len(texts))
        if self.languages and known.any():
            x = ngram_features([t for t, k in zip(texts, known) if k], DIMS, ORDERS)
            margin = x @ self.weights[:-1] + self.weights[-1]
            loss = np.stack([(np.logaddexp(0, -margin * c) * t).sum(1)
                             for c, t in zip(self.code, self.trust)], 1)
            p = np.exp(loss.min(1, keepdims=True) - loss)
            p /= p.sum(1, keepdims=True)
            ranked = np.sort(p, 1)
            best[known], score[known] = p.argmax(1), ranked[:, -1]
            lead[known] = ranked[:, -1] - (ranked[:, -2] if p.shape[1] > 1 else 0)
        known &= bool(self.languages)
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                score, lead)


def fit_language_model(x: np.ndarray, language: np.ndarray) -> LanguageModel:
    """Fit one classifier per codeword bit on training vectors."""
    languages = sorted(set(language))
    code = codewords(len(languages))
    k = np.array([languages.index(v) for v in language], int)
    if not len(languages) or not code.shape[1]:
        return LanguageModel(languages, code, code, np.zeros((DIMS + 1, code.shape[1])))
    bits = code[k]
    weight = (1 / np.bincount(k))[k][:, None] / len(languages)  # languages count alike
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)])

    def gradient(w: np.ndarray) -> np.ndarray:
        margin = bits * (x1 @ w.astype(np.float32))
        pull = -bits * weight / (1 + np.exp(np.clip(margin, -30, 30)))
        return x1.T @ pull.astype(np.float32) + 1e-6 * w

    w = descend(gradient, np.zeros((x1.shape[1], code.shape[1])), 150, 0.5)
    right = (bits * (x1 @ w) > 0).astype(float)
    trust = np.stack([right[k == i].mean(0) for i in range(len(languages))]) + 1e-3
    return LanguageModel(languages, code, trust / trust.sum(1, keepdims=True) * code.shape[1],
                         w.astype(np.float32))


def train(documents: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from the text and language label of documents that are not held out.

    At most ``per_language`` documents of each language are used.  Rows with
    a null language teach nothing; without any label, every text is ``und``.
    """
    picked = pick_rows(documents.where(~held_out()), "lang", per_language)
    return fit_language_model(*training_vectors(documents, picked, DIMS, ORDERS))


def predict(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """``struct(lang, score, ambiguous)`` of a text column.

    Null texts and texts without a letter are ``und`` with score 0 and count
    as ambiguous.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def decode(texts: pa.Array) -> pa.Array:
        lang, score, lead = [], [np.zeros(0)], [np.zeros(0)]
        for block in in_blocks(texts):
            a, b, c = shared.value.decode(block)
            lang += a
            score.append(b)
            lead.append(c)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(np.concatenate(score)),
             pa.array(np.concatenate(lead) < MIN_LEAD)], ["lang", "score", "ambiguous"])

    return decode(F.col(text))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predicted language of every document: one row per input row.

    Returns ``doc_id, held_out, lang_pred, score, ambiguous``.
    """
    found = predict(documents.sparkSession, train(documents))
    return (documents.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    "found.score", "found.ambiguous"))


def keep_identified(documents: DataFrame) -> DataFrame:
    """Documents whose language is clear; all columns are kept as they are."""
    found = predict(documents.sparkSession, train(documents))
    return documents.where(~found["ambiguous"])


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of the ``documents`` table."""
    return identify_languages(spark.read.parquet(f"{source_dir}/documents.parquet"))
