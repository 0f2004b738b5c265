"""Language identification by compression.

For every language there is a dictionary of sample text. A text is compressed once with each,
block by block, and the language whose dictionary makes it smallest is its language. Where two
languages come out almost equally small, the text is rejected as undecided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

UNKNOWN = "und"
# Sample per language: so many documents at most, and so many bytes of them together.
SAMPLE_DOCS = 200
DICTIONARY_BYTES = 64 << 10
# Matches of four bytes count, as words of one language share short syllables; the window holds
# a dictionary and the text around the current place.
PARAMETERS = {"strategy": zstandard.STRATEGY_LAZY, "min_match": 4, "window_log": 18, "hash_log": 15, "chain_log": 15, "search_log": 3, "target_length": 32}
# Every block of a text starts from the dictionary alone. Otherwise a long text would be compressed
# by its own words, and the languages' sizes would draw near each other as it grows.
BLOCK_BYTES = 8 << 10
# A text is rejected if the best size is not smaller than the next by this share.
MIN_MARGIN = 0.003


def sample_dictionaries(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Sample text per language, from documents chosen by a hash of their keys.

    Each language gives at most ``SAMPLE_DOCS`` documents and ``DICTIONARY_BYTES`` bytes, an
    equal share of each, so what reaches the driver depends on the number of languages alone. The
    fewer documents a language has, the more is taken of each. The pieces start at varying places,
    since documents often open alike.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(key).isNotNull() & (F.length(text) > 0))
    order = W.partitionBy(lang).orderBy(F.xxhash64(key), key)
    chosen = known.select(key, lang).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= SAMPLE_DOCS)
    chosen = chosen.withColumn("_share", F.floor(F.lit(DICTIONARY_BYTES) / F.count("*").over(W.partitionBy(lang))).cast("int"))
    start = F.pmod(F.xxhash64(F.lit("start"), key), F.greatest(F.length(text) - F.col("_share"), F.lit(0)) + 1).cast("int") + 1
    texts = known.select(key, lang, text).join(F.broadcast(chosen), [key, lang]).select(lang, "_rank", F.substr(F.col(text), start, F.col("_share")).alias("_text"))
    per_lang = texts.groupBy(lang).agg(F.sort_array(F.collect_list(F.struct("_rank", "_text"))).alias("_rows"))
    return {row[lang]: "\n".join(x._text for x in row._rows).lower().encode()[:DICTIONARY_BYTES] for row in per_lang.collect()}


def _compressed_size(compressor: zstandard.ZstdCompressor, text: pa.Buffer) -> int:
    return sum(len(compressor.compress(text[at : at + BLOCK_BYTES])) for at in range(0, max(1, text.size), BLOCK_BYTES))


class Classifier:
    """Sizes of texts under each language's dictionary. Made anew in every task."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self.langs, self.min_margin, self.compressors = sorted(dictionaries), min_margin, []
        for lang in self.langs:
            sample = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters(write_content_size=False, write_checksum=False, write_dict_id=False, **PARAMETERS)
            sample.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=sample, compression_params=settings))

    def classify(self, column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The language, the score and whether it is rejected, for each text."""
        texts, n = pc.fill_null(column, ""), len(self.langs)
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
        best, score = np.full(len(texts), n), np.zeros(len(texts))
        if n and len(texts):
            plain = [x.as_buffer() for x in pc.utf8_lower(texts).cast(pa.binary())]
            sizes = np.array([[_compressed_size(c, x) for c in self.compressors] for x in plain], float)
            order = np.sort(sizes, axis=1)
            best = np.where(lettered, sizes.argmin(1), n)
            score = np.where(lettered, 1 - order[:, 0] / order[:, 1] if n > 1 else 1.0, 0.0)
        return pa.array([*self.langs, UNKNOWN]).take(pa.array(best)), score, (best == n) | (score < self.min_margin)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], key: str = "doc_id", text: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """For every row the key, ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the share by which the best language's size stays below the next best. A null
    text, or one without a letter, gets ``und`` and the score 0 and is rejected. Equal sizes go
    to the language that comes first in the alphabet, and are rejected. Texts count whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries, min_margin)
        for batch in batches:
            langs, score, rejected = classifier.classify(batch.column("text"))
            yield pa.record_batch([batch.column("key"), langs, pa.array(score), pa.array(rejected)], names=["key", "lang_pred", "score", "rejected"])

    kind = docs.schema[key].dataType
    read = docs.select(F.col(key).cast("string").alias("key"), F.col(text).cast("string").alias("text"))
    found = read.mapInArrow(run, "key string, lang_pred string, score double, rejected boolean")
    return found.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows whose language is decided, with their own columns, filtered where they lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries, min_margin)
        for batch in batches:
            yield batch.filter(pa.array(~classifier.classify(batch.column(text))[2]))

    return docs.mapInArrow(run, docs.schema)
