"""Token counts of whole texts, huge ones in overlapping chunks.

A huge text is encoded chunk by chunk, so memory follows the chunk and not
the text.  Each chunk begins before the last one ends.  Where both have a
word of the tokenizer starting at the same character, with another one
behind it, the two encodings agree from there on: the rule that cuts words
reads forwards, and tokens never cross them.  The counts are spliced there.
If an overlap has no such place, it is widened until it has one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.features import in_blocks
from starling.llm.tokens import encoder, tokenizer_path

#: Characters of a chunk and of the first overlap; texts up to one chunk are encoded whole.
CHUNK, OVERLAP = 1 << 15, 1 << 8
#: A document with more tokens than this is over the limit.
TOKEN_LIMIT = 2048


def _word_starts(encoding, base: int) -> dict[int, int]:
    """First token of every word, by the character of the text where it starts."""
    starts, last = {}, None
    for i, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word is None or word != last:
            starts.setdefault(base + begin, i)
        last = word
    return starts


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of a text, from encodings of overlapping chunks."""
    def encode(start: int, end: int):
        return tokenizer.encode(text[start:end], add_special_tokens=False)

    total, start, end = 0, 0, min(chunk, len(text))
    current, first = encode(start, end), 0
    while end < len(text):
        width = overlap
        while True:
            back = max(start, end - width)
            ahead = min(len(text), back + width + chunk)
            following = encode(back, ahead)
            here, there = _word_starts(current, start), _word_starts(following, back)
            # Words at the edges may be cut: leave out the first of the new
            # chunk and the last two of the old one.
            sure = sorted(p for p in here if here[p] >= first)[:-2]
            common = [p for p in sure if p in there and p > back]
            common = [p for p in common if there[p] > 0]
            if common:
                break
            if back == start:  # no word ends in this chunk: take the text up to here together
                end = min(len(text), end + max(chunk, end - start))
                current = encode(start, end)
                if end == len(text):
                    return total + len(current.ids) - first
                width = overlap
                continue
            width *= 2
        splice = common[len(common) // 2]
        total += here[splice] - first
        current, first, start, end = following, there[splice], back, ahead
    return total + len(current.ids) - first


def token_count(text: str | Column = "text", tokenizer: str | None = None,
                chunk: int = CHUNK) -> Column:
    """Number of tokens of a text column, as the tokenizer's library gives it.

    ``tokenizer`` is the path of a ``.json`` file for *tokenizers* or a
    ``.model`` file for *sentencepiece* that all executors can read.  No
    special tokens are added.  Null and empty texts have none.
    """
    path = tokenizer or tokenizer_path("word_bpe_49k.json")

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            pieces = SentencePieceProcessor(model_file=path)
            return pa.array([len(pieces.encode(t or "")) for b in in_blocks(texts) for t in b],
                            pa.int64())
        words = encoder(path)
        huge = (pc.greater(pc.utf8_length(texts.fill_null("")), chunk) if words.by_word
                else pa.array(np.zeros(len(texts), bool)))
        short = pc.if_else(huge, pa.scalar("", texts.type), texts)
        counts = np.concatenate([np.zeros(0, np.int64),
                                 *[np.diff(starts) for _, starts in words.encode_blocks(short)]])
        for i in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
            counts[i] = count_in_chunks(words.tokenizer, texts[int(i)].as_py(), chunk)
        return pa.array(counts)

    return count(text)


def count_tokens(documents: DataFrame, tokenizer: str | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document, one row per input row."""
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                             .alias("n_bytes"), token_count("text", tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table."""
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"))
