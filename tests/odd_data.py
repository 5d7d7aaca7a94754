"""Input tables with edge-case rows. All data is synthetic, and much is deliberately malformed.

Values are drawn from small sets to produce key collisions, tied sums and conflicting versions.
"""

import hashlib
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN, april_timestamp
from txnlake.queries import workspace
from txnlake.schema import RAW_COLUMNS

TABLES = (
    workspace.SILVER,
    workspace.BRONZE,
    workspace.RAW,
    workspace.CHANNEL_LOADS,
    workspace.VERDICTS,
    workspace.TEXT_DELIVERY,
    workspace.SAMPLE_LINES,
    workspace.DIRECTORY,
    workspace.PLACES,
)

ACCOUNTS = ["A", "A", "A", "a", " A", "", "24", "Ｂ", "😀", "C" * 1500]
STEPS = [None, -25, -24, -23, -1, 0, 0, 1, 2, 23, 24, 25, 47, 48, 600]
TYPES = [
    "TRANSFER",
    "TRANSFER",
    "CASH_OUT",
    "CASH_OUT",
    "PAYMENT",
    "TRANSFER ",
    "",
    "DÉBIT",
]
AMOUNT_TEXTS = {
    0.0: "0.0",
    -12.5: "-12.5",
    100.0: "100.0",
    0.00048828125: "4.8828125E-4",
    200_000.0: "200000.0",
    10_000_000.0: "1.0E7",
    12_500_000.75: "1.250000075E7",
}
LOAD_TIMES = [
    april_timestamp(1),
    april_timestamp(8, 23),
    april_timestamp(9),
    april_timestamp(1) + timedelta(hours=720),
]

NUMERIC_STRINGS = [
    *(
        None,
        "",
        " ",
        "7",
        "007",
        "+7",
        "-7.9",
        "7.",
        ".5",
        "\t7\n",
        "2.5e3",
        "1e",
        "1d",
        "0x10",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648.9",
        "NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "inf",
    ),
    *("１２", "7 ", "7 ", "1,250.00", "1_000", "false", "--1"),
]

CSV_LINES = [
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,a,b,isFraud,isFlaggedFraud",
    "",
    " ",
    ",,,,,,,,,,",
    '"","","","","","","","","","",""',
    '"1","PAYMENT","2.5e3"," C1 ","+1.","-.5","M1, till ""B""","0","0","0","1"',
    "1, payment ,1,back\\slash,1,1,Ｍ😀,1,1,0,0",
    '1,PAYMENT,1,"ends in \\",1,1,mid"quote,1,1,0,0',
    '1,PAYMENT,1,"""",1,1,""",""",1,1,0,0',
    "+1,#hash,1,null,1,1,NaN,1,1,-0,007",
    "2147483648,PAYMENT,1,C1,1,1,M1,1,1,0,0",
    "7.5,PAYMENT,1,C1,1,1,M1,1,1,0,0",
    "1,PAYMENT,1d,C1,1,1,M1,1,1,0,0",
    "1,PAYMENT,NaN,C1,1,1,M1,1,1,0,0",
    '1,PAYMENT,"1,250.00",C1,1,1,M1,1,1,0,0',
    '1,PAYMENT,1,"unclosed,1,1,M1,1,1,0,0',
    "1,PAYMENT,1,C1,1,1,M1,1,1,0",
    "1,PAYMENT,1,C1,1,1,M1,1,1,0,0,",
]


def write_edge_case_tables(source_dir: Path, target_dir: Path):
    target_dir.mkdir()
    for name, rows in _generate_edge_case_rows(random.Random(7)).items():
        base_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), target_dir / f"{name}.parquet"
        )


def write_empty_tables(source_dir: Path, target_dir: Path):
    for name in TABLES:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")


def _generate_edge_case_rows(rng):
    silver_by_id = {
        row["transaction_id"]: row
        for row in (_random_transaction(rng) for _ in range(500))
    }
    existing_rows = list(silver_by_id.values())

    def generate_batch(size):
        valid_rows = (
            rng.choice([_random_transaction(rng), rng.choice(existing_rows)])
            for _ in range(size)
        )
        rows = [_corrupt_row(rng, row) for row in valid_rows]
        return rows + rows[:20] + rows[:1] * 100

    return {
        workspace.SILVER: existing_rows,
        workspace.BRONZE: generate_batch(600),
        workspace.RAW: generate_batch(200),
        workspace.CHANNEL_LOADS: generate_batch(300),
        workspace.VERDICTS: generate_batch(300) + existing_rows[:1] * 50,
        workspace.TEXT_DELIVERY: [
            dict.fromkeys(RAW_COLUMNS, text) for text in NUMERIC_STRINGS
        ],
        workspace.SAMPLE_LINES: [
            {"line_id": 10**9 + i, "file_name": "_odd file.csv", "line_text": line}
            for i, line in enumerate(CSV_LINES * 2)
        ],
        workspace.DIRECTORY: [
            {
                "account_id": rng.choice([None, *ACCOUNTS]),
                "place_id": rng.choice([None, 1, 2, 3, 7, 5000, 9999]),
                "from_step": rng.choice(STEPS),
            }
            for _ in range(80)
        ],
        workspace.PLACES: [{"place_id": 5000, "place_name": None, "region_name": None}],
    }


def _random_transaction(rng):
    row = {
        "step": rng.choice(STEPS),
        "amount": rng.choice(list(AMOUNT_TEXTS)),
        "nameorig": rng.choice(ACCOUNTS),
        "namedest": rng.choice([None, *ACCOUNTS]),
        **_random_non_key_fields(rng),
    }
    key_fields = (
        row["nameorig"],
        row["namedest"],
        row["step"],
        AMOUNT_TEXTS[row["amount"]],
    )
    key = "||".join(str(field) for field in key_fields if field is not None)
    return {"transaction_id": hashlib.sha256(key.encode()).hexdigest(), **row}


def _random_non_key_fields(rng):
    balance_cols = (
        "oldbalanceorg",
        "newbalanceorig",
        "oldbalancedest",
        "newbalancedest",
    )
    return {
        "type": rng.choice(TYPES),
        **{name: rng.choice([None, NAN, 0.0, 100.0]) for name in balance_cols},
        "isfraud": rng.choice([None, 0, 0, 0, 0, 1, 2]),
        "isflaggedfraud": rng.choice([None, 0, 1]),
        "ingest_timestamp": rng.choice(LOAD_TIMES),
        "source_file": rng.choice(["landing/odd", "LANDING/ODD", ""]),
        "channel": rng.choice([None, "", "web", "Web"]),
    }


def _corrupt_row(rng, row):
    overrides = {
        name: value
        for name, value in _random_non_key_fields(rng).items()
        if rng.random() < 0.3
    }
    invalid_fields = [
        {"nameorig": None},
        {"type": None},
        {"amount": None},
        {"amount": NAN},
    ]
    shifted_fields = {"step": None, "namedest": str(row["step"])}
    return {
        **row,
        **overrides,
        **rng.choice([*invalid_fields, shifted_fields, *[{}] * 15]),
    }
