from collections.abc import Iterator

from roadplume.llm import sharding
from tests.compare import assert_rows
from tests.llm.documents import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    collect_corpus_rows,
    prose,
    uses_python_udf,
)

MAX_SHARD_SIZE = 1500


def split_oversized_shards(
    sizes: list[tuple[int, int]], shard_id: int = 1, depth: int = 0
) -> Iterator[tuple]:
    total_bytes = sum(size for _, size in sizes)
    if total_bytes > MAX_SHARD_SIZE and len({key for key, _ in sizes}) > 1:
        for child_id in (2 * shard_id, 2 * shard_id + 1):
            child_sizes = [
                entry
                for entry in sizes
                if entry[0] >> sharding.HASH_BITS - depth - 1 == child_id
            ]
            yield from split_oversized_shards(child_sizes, child_id, depth + 1)
    elif sizes:
        yield shard_id, depth, len(sizes), total_bytes, total_bytes > MAX_SHARD_SIZE


def test_shards_match_recursive_splitting_and_preserve_all_rows(spark, tmp_path):
    rows = (
        make_document_rows([*(prose(n, n) for n in range(60)), *["a common text"] * 40])
        + make_edge_case_rows()
    )
    docs_df = documents(spark, rows)
    shards_df, directory_df = sharding.write_shards(
        docs_df, str(tmp_path), MAX_SHARD_SIZE
    )
    sizes = [
        (key, len((text or "").encode()))
        for key, text in docs_df.select(sharding.document_hash(), "text").collect()
    ]
    expected = list(split_oversized_shards(sizes))
    assert_rows(directory_df, expected)
    assert sorted(entry[2] for entry in expected if entry[-1]) == [1, 3]
    assert_rows(collect_corpus_rows(shards_df), rows)
    assert_rows(
        shards_df.groupBy("shard_id").count(),
        [(entry[0], entry[2]) for entry in expected],
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(expected)
    assert not uses_python_udf(sharding.assign_shards(docs_df, directory_df))


def test_size_limit_is_inclusive_and_new_rows_only_split_existing_shards(spark):
    def get_shard_ids(texts: list[str]) -> list[int]:
        directory_df = sharding.build_directory(
            documents(spark, make_document_rows(texts)), MAX_SHARD_SIZE
        )
        return [row.shard_id for row in directory_df.collect()]

    assert get_shard_ids(["é" * 250] * 3) == [1]
    before = get_shard_ids(["x" * 100] * 100)
    after = get_shard_ids(["x" * 100] * 115)
    assert set(before) & set(after)
    assert all(
        any(shard_id >> shift in before for shift in range(8)) for shard_id in after
    )
