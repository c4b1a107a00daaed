"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    row_number,
    substring,
    when,
)

from roadplume.llm import corpus
from roadplume.llm.batches import normalize_letters, map_text_batches, cache_per_worker

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_COMPRESSION_LEVEL = 9
# Compress texts in chunks, because on longer input the text's own history would outweigh the dictionary.
_CHUNK_BYTES = 4096
# Without a compressible prefix, a short text would be stored uncompressed regardless of the dictionary.
_PADDING_PREFIX = b" " * 40
# Random variation in a compressed size is roughly this factor times its square root.
_NOISE = 0.25


def train_dictionaries(
    docs: DataFrame, excerpts: int = 256, excerpt_chars: int = 512
) -> dict[str, bytes]:
    """Build a raw-content dictionary per `lang` from one excerpt each of up to `excerpts` distinct texts.

    Texts are sampled by lowest hash, so duplicates count once and row order does not matter. Rows with a null lang or
    no letters are ignored. The most common language comes first. Raises ValueError above `MAX_LANGUAGES` languages.
    """
    labelled_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    excerpt_start = (
        greatest((length("text") - excerpt_chars) / 2, lit(0)).cast("int") + 1
    )
    hashed_docs = labelled_docs.select(
        "lang", corpus.uniform("text").alias("draw"), "text"
    )
    text_counts, metrics = corpus.materialize_with_metrics(
        hashed_docs.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    if metrics["rows"] > MAX_LANGUAGES:
        raise ValueError(
            f"There are {metrics['rows']} languages; at most {MAX_LANGUAGES} are supported."
        )

    # Downsample first so that no task ranks more than a few times `excerpts` rows, however common a language is.
    sampled_docs = hashed_docs.join(broadcast(text_counts), "lang").filter(
        col("draw") * col("texts") < 3 * excerpts
    )
    excerpt = make_valid_utf8(substring("text", excerpt_start, excerpt_chars))
    distinct_excerpts = sampled_docs.groupBy("lang", "texts", "draw").agg(
        F.min(excerpt).alias("excerpt")
    )
    ranked_excerpts = distinct_excerpts.withColumn(
        "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    excerpts_by_lang = defaultdict(list)
    top_excerpts = ranked_excerpts.filter(col("place") <= excerpts).select(
        -col("texts"), "lang", "place", "excerpt"
    )
    for _, lang, _, text in sorted(top_excerpts.collect()):
        excerpts_by_lang[lang].append(text)
    return {
        lang: " ".join(normalize_letters(pa.array(texts)).to_pylist()).encode()
        for lang, texts in excerpts_by_lang.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return doc_id, closest, score, margin, rejected and language for each document.

    `closest` is the language that best compresses the letters of the full text; ties go to the first one. `margin` is
    the fraction of bytes saved over the runner-up, and `score` (0 to 1) measures that saving against random variation.
    A margin below `min_margin` sets `rejected` and makes `language` "und". If a text has no letters or there are no
    dictionaries, `closest` is also "und" and the score is 0. A single dictionary has no runner-up, so its margin is 1.
    """
    languages = list(dictionaries)
    get_compressors = cache_per_worker(
        docs.sparkSession,
        _build_compressors,
        [dictionaries[lang] for lang in languages],
    )

    def classify_batch(batch: pa.RecordBatch) -> dict:
        texts = normalize_letters(batch["text"]).cast(pa.large_binary()).to_pylist()
        has_letters = pc.match_substring_regex(batch["text"], r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        closest = np.full(len(batch), len(languages))
        score = np.zeros(len(batch))
        margin = np.zeros(len(batch))
        if languages and has_letters.any():
            texts = [
                text
                for text, text_has_letters in zip(texts, has_letters)
                if text_has_letters
            ]
            sizes = np.array(
                [
                    [_compressed_size(compressor, text) for text in texts]
                    for compressor in get_compressors()
                ]
            )
            sorted_sizes = np.sort(sizes, axis=0)
            closest[has_letters] = sizes.argmin(axis=0)
            margin[has_letters] = (
                1 - sorted_sizes[0] / sorted_sizes[1] if len(languages) > 1 else 1
            )
            score[has_letters] = 1 / np.exp(
                (sorted_sizes[0] - sorted_sizes) / (_NOISE * np.sqrt(sorted_sizes[0]))
            ).sum(axis=0)
        labels = pa.array([*languages, UNDETERMINED]).take(closest)
        return {
            "doc_id": batch["doc_id"],
            "closest": labels,
            "score": score,
            "margin": margin,
        }

    texts = docs.select("doc_id", make_valid_utf8(corpus.text_or_empty()).alias("text"))
    predictions = map_text_batches(
        texts,
        classify_batch,
        "doc_id long, closest string, score double, margin double",
    )
    is_rejected = (col("margin") < min_margin) | (col("score") == 0)
    language = when(is_rejected, UNDETERMINED).otherwise(col("closest"))
    return predictions.withColumns({"rejected": is_rejected, "language": language})


def _build_compressors(contents: list[bytes]) -> list[zstandard.ZstdCompressor]:
    compressors = []
    for content in contents:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        compressors.append(
            zstandard.ZstdCompressor(
                level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
            )
        )
    return compressors


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    chunks = (
        _PADDING_PREFIX + text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    )
    overhead = len(compressor.compress(_PADDING_PREFIX))
    return max(1, sum(len(compressor.compress(chunk)) - overhead for chunk in chunks))
