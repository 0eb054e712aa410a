"""Tests for the generic operators against pure Python reference implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from stumpline.operators.components import connected_components
from stumpline.operators.joins import diff_rows
from stumpline.operators.near_names import link_names_within_one_edit
from stumpline.operators.pairwise_fit import PairLoss, fit_pairwise_effects
from stumpline.operators.ranking import greatest_per_key, with_rank
from stumpline.operators.stretches import collapse_runs
from stumpline.schemas import DOUBLE, INT, TEXT, make_struct
from tests.brute_force import components, within_one_edit
from tests.rows import make_df, values


def table(spark, rows, **columns):
    return make_df(
        spark,
        make_struct(**columns),
        (dict(zip(columns, row, strict=True)) for row in rows),
    )


@pytest.mark.parametrize(
    ("slices", "descending"), [(1, False), (7, False), (7, True), (150, False)]
)
def test_collapse_runs_does_not_depend_on_partition_boundaries(
    spark, configure, slices, descending
):
    configure(
        {
            "spark.sql.shuffle.partitions": slices,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(slices)
    histories = {
        "hot": [
            state
            for _ in range(60)
            for state in [rng.choice("ab") if rng.random() < 0.7 else None] * 3
        ],
        "frozen": ["a"] * 120,
        None: [rng.choice("ab") for _ in range(40)],
        "single": [None],
    }
    expected = []
    for key, states in histories.items():
        ordered = sorted(enumerate(states), key=lambda row: row[0], reverse=descending)
        runs = [
            list(run) for _, run in itertools.groupby(ordered, key=lambda row: row[1])
        ]
        run_starts = [(None, None), *(run[0] for run in runs), (None, None)]
        for run_no, run in enumerate(runs, 1):
            expected.append(
                (
                    key,
                    *run[0],
                    run_no,
                    len(run),
                    run_starts[run_no - 1][1],
                    run_starts[run_no + 1][0],
                )
            )

    rows = [
        (key, position, state)
        for key, states in histories.items()
        for position, state in enumerate(states)
    ]
    runs_df = collapse_runs(
        table(spark, rows, key=TEXT, at=INT, state=TEXT),
        ["key"],
        ["at"],
        ["state"],
        descending,
    )
    flat_df = runs_df.withColumns(
        {
            "previous_state": col("previous_state.state"),
            "next_start": col("next_start.at"),
        }
    )
    assert sorted(values(flat_df), key=str) == sorted(expected, key=str)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, node) for node in range(1001, 1200)]
    edges = [
        *chain,
        *star,
        *star,
        (500, 501),
        (501, 500),
        (7, 7),
        (900, 900),
        (901, None),
    ]
    labels = values(connected_components(table(spark, edges, a=INT, b=INT)))
    assert components(labels) == components([*chain, *star, (500, 501)])
    assert len(labels) == 151 + 200 + 2
    assert len({component for _, component in labels}) == 3


def test_one_edit_links_yield_same_components_as_brute_force(spark):
    rng = random.Random(3)
    names = {
        (rng.choice("xy"), "".join(rng.choices("a1:é😀", k=rng.randrange(8))))
        for _ in range(500)
    }
    links = values(
        link_names_within_one_edit(
            table(spark, names, scope=TEXT, name=TEXT), ["scope"], "name"
        )
    )
    pairs = [
        (a, b)
        for a, b in itertools.combinations(names, 2)
        if a[0] == b[0] and within_one_edit(a[1], b[1])
    ]
    assert all(within_one_edit(name, near_name) for _, name, near_name in links)
    assert components(
        ((scope, name), (scope, near_name)) for scope, name, near_name in links
    ) == components(pairs)


def test_one_edit_links_compare_long_names_without_truncation(spark):
    padding = "Mill Field é" * 5000
    names = [padding + middle + padding for middle in ("", "x", "yyy")]
    links_df = link_names_within_one_edit(
        table(spark, [("leeds", name) for name in names], scope=TEXT, name=TEXT),
        ["scope"],
        "name",
    )
    assert [set(link) for link in values(links_df, "name", "near_name")] == [
        set(names[:2])
    ]


def test_pairwise_fit_matches_exact_solution_within_tolerance(spark):
    rng = random.Random(9)
    rows = [
        (*rng.sample(range(30), 2), rng.gauss(0, 1), rng.choice([1.0, 1.0, 40.0]))
        for _ in range(90)
    ]

    def squared_loss(a, b):
        residual = a + b - col("target")
        weight = col("weight")
        return PairLoss(
            weight * residual * residual / 2,
            weight * residual,
            weight * residual,
            weight,
        )

    design = np.array(
        [[node in row[:2] for node in range(30)] for row in rows], dtype=float
    )
    targets, weights = np.array([row[2:] for row in rows]).T
    exact = np.linalg.solve(
        design.T * weights @ design + 2 * np.eye(30), design.T * weights @ targets
    )
    pairs_df = table(spark, rows, a=INT, b=INT, target=DOUBLE, weight=DOUBLE)
    fitted = dict(
        values(fit_pairwise_effects(pairs_df, squared_loss, penalty=2, tolerance=0.01))
    )
    assert fitted == pytest.approx(dict(enumerate(exact)), abs=0.01)


def test_greatest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    df = table(
        spark,
        [("k", 1, "z"), ("k", 2, None), ("k", None, "zz"), (None, 0, "a")],
        key=TEXT,
        at=INT,
        note=TEXT,
    )
    assert values(greatest_per_key(df, ["key"], ["at"])) == [
        (None, 0, "a"),
        ("k", 2, None),
    ]


def test_equal_values_share_a_rank(spark):
    df = table(spark, [(None, 5), (None, 5), (None, 3), ("k", 0)], key=TEXT, wins=INT)
    assert values(with_rank(df, ["key"], "wins", "rank")) == [
        (None, 3, 3),
        (None, 5, 1),
        (None, 5, 1),
        ("k", 0, 1),
    ]


def test_diff_rows_is_null_safe(spark):
    before_df = table(
        spark, [(None, 1), ("same", None), ("gone", 3)], key=TEXT, value=INT
    )
    after_df = table(
        spark, [(None, None), ("same", None), ("new", None)], key=TEXT, value=INT
    )
    assert values(diff_rows(before_df, after_df, ["key"])) == [
        ("delete", "gone", 3),
        ("insert", "new", None),
        ("update", None, None),
    ]
