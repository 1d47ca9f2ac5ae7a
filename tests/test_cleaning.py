"""Test cleaning of codes, dates and contractor names. The misspellings are synthetic."""

from itertools import product

from slipgauge import Portfolio, schemas
from slipgauge.operators import cleaning
from slipgauge.plans.cleaning import CLEAN_INPUTS, clean_inputs
from tests.support import (
    assert_rows,
    run_reference_query,
    make_dataframe,
    make_records,
    write_folder,
)


def get_contractor_name_variants(spark, names):
    projects_df = make_dataframe(
        spark, schemas.PROJECTS, "project_id contractor_name", *enumerate(names)
    )
    return cleaning.contractor_name_variants(projects_df)


def test_groups_name_variants_and_flags_typos_without_merging(spark):
    names = [
        "Ácme Ltd.",
        "ACME LTD",
        "ACME LTD",
        "Acme Ld",
        "ｂｏｌｔ",
        "Bolt",
        "--",
        "",
        None,
    ]
    assert_rows(
        get_contractor_name_variants(spark, names),
        [
            ("ACME LTD", "ACME LTD", 2, 3, 2, "Acme Ld"),
            ("Ácme Ltd.", "ACME LTD", 1, 3, 2, "Acme Ld"),
            ("Acme Ld", "Acme Ld", 1, 1, 1, "ACME LTD"),
            ("Bolt", "Bolt", 1, 2, 2, None),
            ("ｂｏｌｔ", "Bolt", 1, 2, 2, None),
        ],
    )


def test_similar_firms_have_edit_distance_one(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    names = [
        "".join(letters) for n in (1, 2, 3, 4) for letters in product("AB𠀀", repeat=n)
    ][::5]
    project_counts = {name: 1 + index % 3 for index, name in enumerate(names)}
    ranked = sorted(names, key=lambda name: (-project_counts[name], name))
    expected = [
        (
            name,
            next((other for other in ranked if is_one_edit_apart(name, other)), None),
        )
        for name in names
    ]
    variants_df = get_contractor_name_variants(
        spark, [name for name in names for _ in range(project_counts[name])]
    )
    assert_rows(variants_df.select("contractor_name", "similar_firm"), expected)


def test_repairs_match_hand_computed_values(spark, warehouse, tmp_path):
    data_dir = write_folder(
        tmp_path / "data",
        projects=make_records(
            "project_id contractor_name", (1, "acme"), (2, "Acme"), (3, "?")
        ),
        tasks=make_records(
            "task_id project_id critical_flag", (10, 1, "y"), (20, 2, "maybe")
        ),
        task_progress_updates=make_records(
            "update_id task_id project_id status_flag delay_reason_code actual_finish_date",
            *[(1, 10, 1, "blocked ", "NONE", "29/02/2024")] * 2,
            (2, 20, 2, "Stuck", "Strike", "30/02/2024"),
            (3, 20, 2, None, "None", ""),
            (4, 20, None, "completed", "None", "2024-03-01"),
        ),
    )
    assert_rows(
        clean_inputs(spark, data_dir, warehouse.root).drop(
            "old_category", "risk_category"
        ),
        [
            (1, "Acme", 3, 1, 0, 7, 35.5),
            (2, "Acme", 0, 0, 1, 7, 7),
            (3, None, 0, 0, 0, 7, 7),
        ],
    )
    updates_df = Portfolio.from_parquet(
        spark, warehouse.location(CLEAN_INPUTS), strict=True
    ).updates
    assert_rows(
        updates_df.select("update_id", "status_flag", "actual_finish_date"),
        [
            (1, "Blocked", "2024-02-29"),
            (2, "Stuck", None),
            (3, None, None),
            (4, "Completed", "2024-03-01"),
        ],
    )


def test_cleaning_never_lowers_scores_and_is_idempotent(spark, data_dir, warehouse):
    report = clean_inputs(spark, data_dir, warehouse.root).collect()
    old_scores = [
        (row["project_id"], row["risk_score"])
        for row in run_reference_query(data_dir, "risk_score_v2")
    ]
    assert_rows([(row.project_id, row.old_score) for row in report], old_scores)
    assert all(row.risk_score >= row.old_score for row in report)

    first_dir = warehouse.location(CLEAN_INPUTS)
    rerun_report = clean_inputs(spark, first_dir, warehouse.root).collect()
    assert not any(
        row[name] for row in rerun_report for name in cleaning.REPAIR_COUNT_COLUMNS
    )
    second_dir = warehouse.location(CLEAN_INPUTS)
    first = Portfolio.from_parquet(spark, first_dir)
    second = Portfolio.from_parquet(spark, second_dir)
    assert all(
        first[table].exceptAll(second[table]).isEmpty() for table in schemas.INPUTS
    )
