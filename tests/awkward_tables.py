"""A small, complete set of test tables with a high rate of edge cases. All data is synthetic.

Keys are skewed: one branch has a third of the applications and one application has a third of the scores. The data
includes ties, boundary values, nulls, NaNs and infinities; files and payloads are deliberately malformed.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa

from lendscope.schema import INPUTS, LOAN_COLUMNS
from tests.support import INF, NAN, add_file, add_rows, version

N_APPLICATIONS = 400

_EDGE_CASE_VALUES = {
    "person_age": [
        None,
        NAN,
        0.0,
        -0.0,
        -1.0,
        17.0,
        18.0,
        25.0,
        25.5,
        65.0,
        110.0,
        111.0,
        INF,
    ],
    "person_gender": [None, "", "FEMALE", "Male", " female", "NA"],
    "person_education": [
        None,
        "master",
        "Maîtrise",
        "Maîtrise",
        "missing",
        "\U0001f393",
        "Ａ",
    ],
    "person_income": [None, NAN, INF, -INF, 0.0, -100.0, 5e7],
    "person_emp_exp": [None, -1, 99],
    "person_home_ownership": [None, "own", "Mortgage", "BOAT", "RENT "],
    "loan_amnt": [None, NAN, INF, -500.0, 0.0, 0.1 + 0.2],
    "loan_intent": [
        None,
        "",
        "medical",
        "ALL",
        'a "b", c\\',
        "two\nlines\r\nand\rmore",
        "${x} it's",
        "x" * 5000,
    ],
    "loan_int_rate": [None, NAN, 0.0],
    "loan_percent_income": [None, NAN, INF, 0.0],
    "cb_person_cred_hist_length": [None, NAN, -1.0, 0.0, 3.0, 3.5, 40.0, 41.0],
    "credit_score": [None, 299, 300, 579, 580, 900, 901, -2_147_483_648],
    "previous_loan_defaults_on_file": [None, "YES", "yes", " Yes", "unknown"],
    "loan_status": [None, 2, -1],
}
_EDGE_CASE_FIELDS = [
    *(
        "",
        "NA",
        '"N/A"',
        "#N/A N/A",
        "7.0",
        "7.5",
        " 12 ",
        "+3",
        "1e2",
        ".5",
        "5.",
        "9.5%",
        "#DIV/0!",
        "inf",
    ),
    *(
        "1d",
        "0x10",
        "3000000000",
        '"1,200"',
        '"a;b|c\td,e"',
        '"say ""hi"""',
        '""',
        '"open',
        " padded ",
    ),
]
_EDGE_CASE_JSON_VALUES = [
    None,
    "12.5",
    "1e2",
    "abc",
    "",
    "NaN",
    True,
    [1],
    {"yearly": 1},
    640.5,
    0,
]


def write_edge_case_tables(data_dir, seed: int = 7) -> str:
    rng = random.Random(seed)
    files, lines = _generate_files(rng)
    add_file(data_dir, "lineitem", _generate_order_lines(rng))
    return add_rows(
        data_dir,
        loan_applications=[
            {
                "application_id": n,
                "branch_id": _random_branch_id(rng),
                "application_ts": _random_timestamp(rng),
                **_random_loan(rng),
            }
            for n in rng.sample(range(N_APPLICATIONS), N_APPLICATIONS)
        ],
        application_amendments=_add_duplicates(rng, _generate_amendments(rng)),
        loan_files=files,
        loan_file_lines=lines,
        scoring_requests=_add_duplicates(rng, _generate_requests(rng)),
        model_scores=_add_duplicates(rng, _generate_scores(rng)),
        loan_outcomes=[
            (
                n,
                _random_timestamp(rng),
                0 if n < 20 else rng.choice([0, 0, 0, 0, 1, 1, None, -1]),
            )
            for n in range(N_APPLICATIONS + 20)
            if n % 9
        ],
        loan_exposures=_add_duplicates(rng, _generate_exposures(rng)),
        model_versions=[
            *(version(n, "champion") for n in (1, 2)),
            *(version(n, "challenger") for n in (3, 4, 9)),
            version(5, "Challenger"),
            version(6, intercept=-2.0),
            version(7),
            version(8, intercept=-1.5),
        ],
        model_terms=[
            (6, "dti", 0.2, 0.04),
            (6, "credit_score", 650.0, 1e-9),
            (8, "home_risk", 1.0, -0.5),
        ]
        + [(99, "dti", 0.0, 1.0)],
        model_nodes=[
            node
            for model_id in (7, 8)
            for tree_id in (0, 3, 4, 10)
            for node in _generate_tree_nodes(rng, model_id, tree_id)
        ],
    )


def _random_timestamp(rng) -> datetime:
    if rng.random() < 0.1:
        return datetime(2025, 1, 1) - timedelta(microseconds=rng.randrange(2))
    year_month = rng.choice(
        [(2024, 3), (2024, 11), (2024, 12), (2025, 1), (2025, 2), (2025, 5), (2026, 1)]
    )
    return datetime(*year_month, rng.choice([1, 2, 28]), rng.choice([0, 23]), 59)


def _random_branch_id(rng) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(60)


def _random_loan(rng, odd_share: float = 0.2) -> dict:
    valid_loan = {
        "person_age": float(rng.randrange(18, 70)),
        "person_gender": rng.choice(["female", "male"]),
        "person_education": rng.choice(
            ["High School", "Associate", "Bachelor", "Master", "Doctorate"]
        ),
        "person_income": round(rng.lognormvariate(10.8, 0.5), 2),
        "person_emp_exp": rng.choice([0, 0, 0, 0, 0, 1, 5, 20]),
        "person_home_ownership": rng.choice(["RENT", "MORTGAGE", "OWN", "OTHER"]),
        "loan_amnt": 500.0 * rng.randrange(1, 40),
        "loan_intent": rng.choice(
            ["MEDICAL", "PERSONAL", "VENTURE", "EDUCATION", "DEBTCONSOLIDATION"]
        ),
        "loan_int_rate": rng.randrange(500, 2000) / 100,
        "loan_percent_income": 0.0,
        "cb_person_cred_hist_length": float(rng.randrange(20)),
        "credit_score": rng.randrange(450, 850),
        "previous_loan_defaults_on_file": rng.choice(["Yes", "No", "No"]),
        "loan_status": rng.choice([0, 1, 1]),
    }
    return {
        name: (
            rng.choice(_EDGE_CASE_VALUES[name])
            if rng.random() < odd_share
            else valid_loan[name]
        )
        for name in valid_loan
    }


def _add_duplicates(rng, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_amendments(rng) -> list[dict]:
    rows = []
    for amendment_id in range(200):
        withdrawn = rng.random() < 0.3
        keys = {
            "amendment_id": amendment_id,
            "application_id": rng.randrange(N_APPLICATIONS - 50, N_APPLICATIONS + 20),
        }
        rows.append(
            {
                **keys,
                "amended_ts": _random_timestamp(rng),
                "withdrawn": withdrawn,
                **({} if withdrawn else _random_loan(rng)),
            }
        )
    return rows


def _generate_files(rng) -> tuple[list, list]:
    files = []
    lines = [(999, 1, "person_age"), (999, 2, "30")]
    for file_id in range(30):
        sep = rng.choice(",;\t|")
        files.append(
            (file_id, 1, f"file_{file_id % 5}.csv", _random_timestamp(rng), sep)
        )
        columns = rng.sample(LOAN_COLUMNS, len(LOAN_COLUMNS) - (file_id % 5 == 0))
        columns += rng.choice([[], ["comment"], [columns[0]], ["Person_Age"]])
        header = rng.choice(["", "﻿"]) + sep.join(
            rng.choice([name, f'"{name}"']) for name in columns
        )
        if file_id not in (1, 2):
            lines.append((file_id, 1, "" if file_id == 4 else header))
        for line_no in range(2, {1: 0, 3: 0, 6: 200}.get(file_id, 14)):
            loan = _random_loan(rng, odd_share=0)
            fields = [
                (
                    rng.choice(_EDGE_CASE_FIELDS)
                    if rng.random() < 0.1
                    else str(loan.get(name, "-"))
                )
                for name in columns
            ]
            line_fields = rng.choice([fields] * 7 + [[], fields[:4], [*fields, ""]])
            lines.append((file_id, line_no, sep.join(line_fields)))
    return files, rng.sample(lines, len(lines))


def _generate_requests(rng) -> list[tuple]:
    rows = []
    for request_id in range(200):
        loan = _random_loan(rng, odd_share=0)
        body = {
            name: (
                rng.choice(_EDGE_CASE_JSON_VALUES) if rng.random() < 0.1 else loan[name]
            )
            for name in INPUTS
        }
        text = json.dumps({"note": {"person_age": 1}, **body})
        malformed_payloads = [
            None,
            "",
            "null",
            "{}",
            "7",
            f"[{text}]",
            text[:-9],
            text + "x",
            text + text,
            text.upper(),
        ]
        payload = rng.choice([*malformed_payloads, f" {text}\n", *[text] * 15])
        request_ts = _random_timestamp(rng)
        rows.append(
            (
                request_id,
                1,
                request_ts,
                request_ts + timedelta(hours=1, microseconds=rng.randrange(2)),
                payload,
            )
        )
    return rows


def _generate_scores(rng) -> list[tuple]:
    rows = []
    for score_id in range(3000):
        model_id = rng.choice([1, 2, 2, 2, 3, 3, 4, 4, 5, 11])
        application_id = (
            rng.randrange(20 if model_id == 5 else N_APPLICATIONS + 20)
            if rng.random() < 2 / 3
            else 10
        )
        valid_score = {
            1: rng.randrange(11) / 10,
            3: rng.randrange(101) / 100,
            4: 0.2,
        }.get(model_id, rng.random() ** 2)
        score = (
            rng.choice([None, NAN, INF, -0.1, 1.5])
            if rng.random() < 0.1
            else valid_score
        )
        rows.append((score_id, model_id, application_id, _random_timestamp(rng), score))
    return rows


def _generate_exposures(rng) -> list[tuple]:
    amounts = [None, NAN, INF, -50.0, 0.0, *[1000.0] * 5]
    ratios = [None, NAN, 45.0, -0.1, 0.0, 1.0, *[0.5] * 9]
    return [
        (
            application_id,
            day,
            rng.choice([*amounts, *[rng.uniform(1, 9000)] * 9]),
            rng.choice(ratios),
        )
        for application_id in range(N_APPLICATIONS + 20)
        for day in (date(2024, 3, 1), date(2024, 12, 31), date(2025, 2, 28))
        if rng.random() < 0.7
    ]


def _generate_tree_nodes(
    rng, model_id: int, tree_id: int, node_id: int = 1
) -> list[tuple]:
    splits = [
        ("credit_score", 600.0),
        ("credit_score", 700.0),
        ("dti", 0.2),
        ("person_age", 25.0),
    ]
    feature, threshold = rng.choice(
        [*splits, ("has_default_before", 1.0), ("loan_int_rate", 10.0)]
    )
    node_attrs = (
        rng.random() < 0.5,
        rng.randrange(-4096, 4096) / 4096,
        rng.randrange(1, 500),
    )
    if tree_id == 3 or node_id >= 16 or (node_id > 1 and rng.random() < 0.2):
        return [
            (
                model_id,
                tree_id,
                node_id,
                *rng.choice([(None, None), (feature, None), (None, threshold)]),
                *node_attrs,
            )
        ]
    children = _generate_tree_nodes(
        rng, model_id, tree_id, 2 * node_id
    ) + _generate_tree_nodes(rng, model_id, tree_id, 2 * node_id + 1)
    return [(model_id, tree_id, node_id, feature, threshold, *node_attrs), *children]


def _generate_order_lines(rng) -> pa.Table:
    ship_dates = [None, datetime(1997, 1, 1), datetime(1998, 4, 1)]
    return pa.Table.from_pylist(
        [
            {
                "l_quantity": float(rng.randrange(1, 51)),
                "l_extendedprice": rng.choice([None, NAN, rng.random(), rng.random()]),
                "l_discount": rng.randrange(11) / 100,
                "l_tax": 0.04,
                "l_shipdate": rng.choice(ship_dates),
            }
            for _ in range(600)
        ]
    )
