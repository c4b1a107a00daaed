"""Detect benchmark questions in documents, even if their numbers, names and units were changed.

Both sides are converted to templates that mask those values with typed placeholders, then joined on the hashes of their
token windows. Windows that imply the same question offset form an alignment. An alignment counts only if its slots are
filled consistently, which distinguishes a re-parameterised question from a text that merely has the same structure.

Boilerplate, such as an opening phrase shared by many items, is joined only for text-item pairs that already match on
another window. Boilerplate that is also common in the corpus therefore adds no candidate pairs, and no match is lost.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    lower,
    min_by,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadplume.functions.arrays import bind
from roadplume.llm import corpus
from roadplume.operators.lookup import KeyBloomFilter

WINDOW = 8
# Minimum number of non-placeholder tokens for a window to be evidence of a text's origin.
MIN_FIXED_TOKENS = 4
# Windows shared by more than this many items are boilerplate candidates. The value does not affect results.
STOCK_ITEMS = 8

_TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,6}|[%$€£¥°]"
_CAPITALISED = r"^\p{Lu}\p{M}*+\p{Ll}"

# English number words, units, pronouns that change along with a name, and common words that are never treated
# as names, even at the start of a sentence.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
_UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile milligram gram
    kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon second minute hour day week
    month year cent dollar euro rupee degree acre hectare watt volt joule""".split()
_UNIT_SIGNS = "% $ € £ ¥ ° mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr mph kph kw kwh".split()
_IRREGULAR_UNITS = "inch inches foot feet percent yen".split()
_UNITS = [
    *_UNIT_NAMES,
    *(f"{name}s" for name in _UNIT_NAMES),
    *_IRREGULAR_UNITS,
    *_UNIT_SIGNS,
]
_PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)
_COMMON_WORDS = """a after all an and are as at be before but by calculate can compute did do does each every find for
    from given how if in is it its let no not of on or so solve suppose that the then there these this to was we were
    what when where which while who why will with you""".split()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    token_threshold: int = 20,
) -> DataFrame:
    """Return doc_id, contaminated, n_items, and the best match's item_id, coverage and changed_slots per document.

    A document matches an item of `benchmark` (item_id, text) if consistent alignments cover at least `min_coverage` of
    its tokens, or at least `token_threshold` tokens. Case, punctuation and whitespace are ignored. `changed_slots` is 0
    for a verbatim copy. An alignment is consistent if a value repeated in the item always has the same replacement, and
    distinct names remain distinct.

    Matches are ranked by highest coverage, then fewest changes, then lowest item_id. Items with identical tokens are
    deduplicated to the lowest id. Items shorter than a window must match in full, and items with null text or fewer
    than `MIN_FIXED_TOKENS` fixed tokens never match. The last three columns are null for clean documents.
    """
    contaminated_texts = corpus.materialize_lookup(
        _find_contaminated_texts(docs, benchmark, min_coverage, token_threshold)
    )
    return (
        docs.select("doc_id", corpus.text_digest().alias("digest"))
        .join(contaminated_texts, "digest", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            "best.coverage",
            "best.changed_slots",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    token_threshold: int = 20,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    contaminated_texts = _find_contaminated_texts(
        docs, benchmark, min_coverage, token_threshold
    )
    return corpus.filter_by_keys(
        docs, corpus.text_digest(), contaminated_texts.select("digest"), listed=False
    )


def mask_variable_tokens(tokens: Column) -> Column:
    """Lowercase the tokens and replace variable values with <number>, <unit> and <name> placeholders."""
    vocabulary = [*_NUMBER_WORDS, *_UNITS, *_PRONOUNS, *_COMMON_WORDS]

    def mask_token(token: Column, lowercased: Column) -> Column:
        placeholder = when(lowercased.isin(_NUMBER_WORDS), "<number>").when(
            lowercased.isin(_UNITS), "<unit>"
        )
        return (
            when(
                lowercased.isin(vocabulary),
                placeholder.when(lowercased.isin(_PRONOUNS), "they").otherwise(
                    lowercased
                ),
            )
            .when((lowercased >= "0") & (lowercased < ":"), "<number>")
            .when((token != lowercased) & token.rlike(_CAPITALISED), "<name>")
            .otherwise(lowercased)
        )

    return bind(
        tokens,
        lambda bound_tokens: zip_with(
            bound_tokens, _lowercase_tokens(bound_tokens), mask_token
        ),
    )


def _lowercase_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: lower(token))


def _tokenize_text() -> Column:
    return corpus.matches(corpus.text_or_empty(), _TOKEN)


def _explode_windows(tokens: Column, width: Column) -> Column:
    """Explode tokens into one row per window, with its start, hash, template and unmasked values."""

    def build_windows(template: Column, values: Column) -> Column:
        def build_window(start: Column) -> Column:
            window_template = F.slice(template, start, width)
            window_values = F.slice(values, start, width)
            fields = {
                "start": start,
                "hash": xxhash64(window_template),
                "template": window_template,
                "values": window_values,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return transform(corpus.window_starts(template, width), build_window)

    return inline(
        bind(
            mask_variable_tokens(tokens),
            lambda template: bind(
                _lowercase_tokens(tokens), partial(build_windows, template)
            ),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Build each item's windows in original and lower case, since names are undetectable in a single-case copy."""
    items = benchmark.groupBy(_tokenize_text().alias("tokens")).agg(
        F.min("item_id").alias("item_id")
    )
    case_variants = items.select(
        struct(
            "item_id", xxhash64("tokens").alias("key"), size("tokens").alias("length")
        ).alias("item"),
        least(size("tokens"), lit(WINDOW)).alias("width"),
        explode(array("tokens", _lowercase_tokens(col("tokens")))).alias("spelling"),
    )
    windows = case_variants.select(
        "item", "width", _explode_windows(col("spelling"), col("width"))
    )
    n_fixed_tokens = size(F.filter("template", lambda token: ~token.startswith("<")))
    return windows.filter(n_fixed_tokens >= MIN_FIXED_TOKENS).withColumnsRenamed(
        {"start": "item_start", "values": "item_values"}
    )


def _find_boilerplate_windows(
    benchmark_windows: DataFrame, meets_threshold: Column
) -> DataFrame:
    """Return each item's widely shared windows, provided their combined coverage is below the match threshold."""
    frequent_hashes = (
        benchmark_windows.groupBy("hash")
        .agg(F.count_distinct("item").alias("items"))
        .filter(col("items") > STOCK_ITEMS)
    )
    frequent_windows = benchmark_windows.join(frequent_hashes, "hash", "left_semi")
    position = explode(
        sequence("item_start", col("item_start") + col("width") - 1)
    ).alias("place")
    item_coverage = (
        frequent_windows.select("item", position)
        .groupBy("item")
        .agg(F.count_distinct("place").alias("covered"))
    )
    return frequent_windows.join(
        item_coverage.filter(~meets_threshold), "item", "left_semi"
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float, token_threshold: int
) -> DataFrame:
    """Return the digest, n_items and `best` match of each contaminated text."""
    coverage = col("covered") / col("item.length")
    meets_threshold = (coverage >= min_coverage) | (col("covered") >= token_threshold)
    matches = _aggregate_consistent_matches(
        _find_shared_windows(docs, benchmark, meets_threshold)
    ).filter(meets_threshold)
    sort_key = struct(
        (-coverage).alias("lack"),
        "changed_slots",
        "item.item_id",
        coverage.alias("coverage"),
    )
    return matches.groupBy("digest").agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )


def _find_shared_windows(
    docs: DataFrame, benchmark: DataFrame, meets_threshold: Column
) -> DataFrame:
    """Return the windows shared by each text-item pair, excluding pairs that share only boilerplate."""
    benchmark_windows, metrics = corpus.materialize_with_metrics(
        _build_benchmark_windows(benchmark).distinct(), widths=collect_set("width")
    )
    widths = sorted(metrics["widths"]) or [WINDOW]
    bloom_filter = KeyBloomFilter(benchmark_windows, ["hash"])
    boilerplate_windows = corpus.store(
        _find_boilerplate_windows(benchmark_windows, meets_threshold)
    )
    distinctive_windows = benchmark_windows.join(
        boilerplate_windows, ["item", "hash"], "left_anti"
    )

    # Hash every window in the corpus, but shuffle only those that pass the Bloom filter.
    hashes = bind(
        mask_variable_tokens(_tokenize_text()),
        lambda template: concat(*(corpus.window_hashes(template, n) for n in widths)),
    )
    texts = docs.select(corpus.text_digest().alias("digest"), "text")
    candidate_hashes = bloom_filter.thin(
        texts.select("digest", explode(hashes).alias("hash"))
    )
    candidate_digests = (
        corpus.store(candidate_hashes)
        .join(distinctive_windows, "hash", "left_semi")
        .select("digest")
    )
    candidate_texts = corpus.store(
        corpus.filter_by_keys(
            texts, col("digest"), candidate_digests, listed=True
        ).distinct()
    )

    texts_with_width = candidate_texts.withColumn("width", explode(lit(widths)))
    text_windows = corpus.store(
        bloom_filter.thin(
            texts_with_width.select(
                "digest", _explode_windows(_tokenize_text(), col("width"))
            )
        )
    )
    shared_windows = text_windows.join(distinctive_windows, ["hash", "template"])
    candidate_boilerplate = (
        shared_windows.select("digest", "item")
        .distinct()
        .join(boilerplate_windows, "item")
    )
    return shared_windows.unionByName(
        candidate_boilerplate.join(text_windows, ["digest", "hash", "template"])
    )


def _aggregate_consistent_matches(shared_windows: DataFrame) -> DataFrame:
    """Aggregate consistent alignments into the `covered` token count and `changed_slots` per text-item pair."""
    token = expr(
        """explode(transform(template, (kind, i) ->
        named_struct('place', item_start + i, 'kind', kind, 'original', item_values[i], 'found', values[i])))"""
    )
    offset = col("start") - col("item_start")
    tokens = shared_windows.select(
        "digest", "item", offset.alias("shift"), token.alias("token")
    )
    alignments = tokens.groupBy("digest", "item", "shift").agg(
        collect_set("token.place").alias("places"),
        expr("collect_set(token) FILTER (WHERE token.kind LIKE '<%') AS slots"),
    )

    def count_distinct(slots: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    slots, lambda slot: concat_ws(" ", *(slot[f] for f in fields))
                )
            )
        )

    slots = col("slots")
    name_slots = F.filter(slots, lambda slot: slot["kind"] == "<name>")
    has_consistent_values = count_distinct(slots, "original") == count_distinct(
        slots, "original", "found"
    )
    has_distinct_names = count_distinct(name_slots, "original") == count_distinct(
        name_slots, "found"
    )
    n_changed_slots = size(
        F.filter(slots, lambda slot: slot["original"] != slot["found"])
    )
    n_covered_tokens = size(array_distinct(flatten(collect_set("places"))))
    return (
        alignments.filter(has_consistent_values & has_distinct_names)
        .groupBy("digest", "item")
        .agg(
            n_covered_tokens.alias("covered"),
            min_by(n_changed_slots, struct(-size("places"), n_changed_slots)).alias(
                "changed_slots"
            ),
        )
    )
