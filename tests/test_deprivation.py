import random
from fractions import Fraction

from rxgradient.operators import deprivation, geography, lookup_updates
from rxgradient.operators.components import find_component_roots
from tests.support import assert_rows_equal, make_timestamp, make_df


def brute_force_quintile(rank: int | None, ranks: list[int | None]) -> int:
    if rank is None:
        return 3
    sorted_ranks = sorted(value for value in ranks if value is not None)
    cut_points = []
    for quintile in range(1, 5):
        idx, frac = divmod(Fraction((len(sorted_ranks) - 1) * quintile, 5), 1)
        cut_points.append(
            sorted_ranks[idx]
            + frac
            * (sorted_ranks[min(idx + 1, len(sorted_ranks) - 1)] - sorted_ranks[idx])
        )
    return 1 + sum(cut_point < rank for cut_point in cut_points)


def test_practice_quintiles_match_interpolated_cut_points_for_every_group_size(spark):
    rng = random.Random(0)
    groups = {
        size: [
            rng.choice([None, rng.randint(1, 4), rng.randint(1, 32844)])
            for _ in range(size)
        ]
        for size in range(1, 120)
    }
    groups[None] = example_ranks = [10, 20, 30, 40, 50, 60, 70]
    rows = [(group, rank) for group, ranks in groups.items() for rank in ranks]

    assert [brute_force_quintile(rank, example_ranks) for rank in example_ranks] == [
        1,
        1,
        2,
        3,
        4,
        5,
        5,
    ]
    assert_rows_equal(
        deprivation.with_quintile(
            make_df(spark, "board INT, imd19 INT", rows), ["board"]
        ),
        [
            (group, rank, brute_force_quintile(rank, groups[group]))
            for group, rank in rows
        ],
    )


def test_uses_default_quintile_when_all_ranks_are_null(spark):
    practices_df = make_df(spark, "code STRING, imd19 INT", [("P", None)])
    assert_rows_equal(deprivation.with_quintile(practices_df), [("P", None, 3)])
    assert_rows_equal(
        deprivation.with_approximate_quintile(practices_df), [("P", None, 3)]
    )


def test_lookup_joins_do_not_duplicate_practices_or_match_null_keys(spark):
    practices = [
        ("merged", "\tqa1 1aa "),
        ("blank", " "),
        ("none", None),
        ("lost", "QA11AA"),
    ]
    directory = [
        ("QA1 1AA", "N2"),
        ("qa1 1aa", "N1"),
        ("QA1 1AA", None),
        ("", "N1"),
        (None, "N1"),
    ]
    ranks = [
        {"lsoa11cd": code, "imd19": rank}
        for code, rank in [("A", 900), ("B", 100), (None, 1)]
    ]
    crosswalk = [("A", "N1"), ("B", "N1"), ("B", "N1"), (None, "N1"), ("A", None)]

    located_df = geography.locate_practices(
        make_df(spark, "organisation_code STRING, postcode STRING", practices),
        make_df(spark, "postcode_directory", directory),
    )
    area_ranks_df = deprivation.area_ranks(
        make_df(spark, "deprivation", ranks),
        make_df(spark, "area_crosswalk", crosswalk),
    )
    assert_rows_equal(
        deprivation.with_imd_rank(located_df, area_ranks_df),
        [("merged", "QA1 1AA", "N1", 100), ("lost", "QA11AA", None, None)]
        + [("blank", None, None, None), ("none", None, None, None)],
    )


def test_apply_crosswalk_is_idempotent(spark):
    ranks = [
        {"fid": 1, "lsoa11cd": "split"},
        {"fid": 2, "lsoa11cd": "gone"},
        {"fid": 3},
    ]
    pairs = [
        ("split", "N1"),
        ("split", "N2"),
        ("split", "N2"),
        ("split", None),
        (None, "N3"),
    ]
    crosswalk_df = make_df(spark, "area_crosswalk", pairs)

    mapped_df = geography.apply_crosswalk(
        make_df(spark, "deprivation", ranks), crosswalk_df
    )

    assert_rows_equal(
        mapped_df.select("fid", "lsoa21cd"),
        [(1, "N1"), (1, "N2"), (2, None), (3, None)],
    )
    assert_rows_equal(geography.apply_crosswalk(mapped_df, crosswalk_df), mapped_df)


def test_area_quintile_one_is_least_deprived(spark):
    schema = "fid LONG, imd19 INT, lsoa21cd STRING, lsoa11cd STRING, lsoa11nm STRING"
    areas_df = make_df(spark, schema, [(n, 10 * n, f"N{n}") for n in range(1, 8)])
    names_df = make_df(spark, "lsoa21cd STRING, lsoa21nm STRING", [("N1", "First")])

    summary_df = deprivation.area_quintiles(areas_df, names_df)

    assert [row.imd_quintile for row in summary_df.orderBy("imd19").collect()] == [
        5,
        4,
        3,
        2,
        2,
        1,
        1,
    ]
    assert_rows_equal(
        deprivation.deprivation_context(summary_df.filter("fid < 7")),
        [(6, 35.0, 10, "N1")],
    )
    assert_rows_equal(deprivation.median_quintile(summary_df.filter("fid < 7")), [(2,)])


def test_finds_connected_components_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    nodes = [f"{i:03}" for i in range(90)]
    rng.shuffle(nodes)
    chain = nodes[:50]
    star = nodes[50:80]
    ring = nodes[80:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (None, ring[0]),
    ]
    edges += zip(ring, ring[1:] + ring[:1])

    assert_rows_equal(
        find_component_roots(make_df(spark, "a STRING, b STRING", edges * 2), "a", "b"),
        [
            (node, min(component))
            for component in (chain, star, ring)
            for node in component
            if node != min(component)
        ],
    )


FEATURES_SCHEMA = """fetched_at TIMESTAMP, page_id LONG, position INT, lsoa11cd STRING, imd19 INT,
    lsoa21cd STRING, postcode STRING, fid LONG, lsoa11nm STRING, lad19cd STRING, lad19nm STRING"""


def test_upsert_replaces_all_rows_of_an_area_with_latest_rank(spark):
    stored = [("A", 1), ("A", 2), ("B", 3), (None, 4)]
    stored = make_df(
        spark,
        "deprivation",
        [{"lsoa11cd": code, "imd19": rank} for code, rank in stored],
    )
    fetched = [
        (make_timestamp(1), 9, 9, "A", 10),
        (make_timestamp(2), 1, 1, "A", 20),
        (make_timestamp(2), 1, 2, "A", 30),
    ]
    fetched += [
        (make_timestamp(3), 1, 1, "B", None),
        (make_timestamp(3), 1, 2, "C", 40),
        (make_timestamp(3), 1, 3, None, 50),
    ]
    fetched = make_df(spark, FEATURES_SCHEMA, fetched)

    merged_df = lookup_updates.upsert_ranks(stored, fetched)

    assert_rows_equal(
        merged_df.select("lsoa11cd", "imd19"),
        [("A", 30), ("B", 3), ("C", 40), (None, 4)],
    )
    assert_rows_equal(lookup_updates.upsert_ranks(merged_df, fetched), merged_df)


def test_add_pairs_inserts_each_new_pair_once(spark):
    stored_df = make_df(spark, "area_crosswalk", [("A", "N"), ("A", "N")])
    pairs = [("A", "N"), ("B", None), ("B", None)]
    fetched_df = make_df(
        spark,
        FEATURES_SCHEMA,
        [{"lsoa11cd": old, "lsoa21cd": new} for old, new in pairs],
    )
    merged_twice_df = lookup_updates.add_pairs(
        lookup_updates.add_pairs(stored_df, fetched_df), fetched_df
    )
    assert_rows_equal(merged_twice_df, [("A", "N"), ("A", "N"), ("B", None)])
