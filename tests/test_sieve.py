from changescope.operators.sieve import apply_bloom_filter
from changescope.sources.scratch import materialize
from tests.builders import values


def test_small_key_set_builds_same_bloom_filter_without_shuffle(spark, request, capsys):
    keys_df = materialize(spark.range(0, 5_000, 7, 4), "wanted")

    def get_filtered_ids_and_shuffle_count():
        filtered_df = apply_bloom_filter(spark.range(5_000), keys_df, ["id"], words=64)
        filtered_df.explain()
        return values(filtered_df, "id"), capsys.readouterr().out.count(
            "Exchange hashpartitioning"
        )

    ids, shuffle_count = get_filtered_ids_and_shuffle_count()
    assert shuffle_count == 0 and set(range(0, 5_000, 7)) < set(ids) < set(range(5_000))
    request.getfixturevalue("as_if_large")
    assert get_filtered_ids_and_shuffle_count() == (ids, 1)
