"""Builders for small test tables with edge-case rows. All donors, codes and malformed lines are synthetic."""

from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from cohortmill.plans.settings import SCREEN_FEATURES, SOCIAL_FEATURES, VALUE_FEATURES
from cohortmill.sources.tables import DATE_TEXTS, MEASURES, STUDY_COLUMNS, table_path

RECORD_FIELDS = [
    (name, pa.float64() if name in MEASURES else pa.string()) for name in STUDY_COLUMNS
]
ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
STARTS = {
    "value_starts": VALUE_FEATURES,
    "social_starts": SOCIAL_FEATURES,
    "screen_starts": SCREEN_FEATURES,
}
SCHEMAS = {
    "donors": [
        *[("donor_id", ID), ("list_id", ID), ("chapter", TEXT), ("remark", TEXT)],
        *RECORD_FIELDS,
        *[("tract", TEXT), ("stgov_old", pa.int32()), ("numprom_old", pa.int32())],
    ],
    "donor_export": [("line_id", ID), ("file_name", TEXT), ("line_text", TEXT)],
    "wide_export": [("line_id", ID), ("file_name", TEXT), ("line_text", TEXT)],
    "donor_updates": [
        ("update_id", ID),
        ("donor_id", ID),
        ("changed_at", TIME),
        ("received_at", TIME),
        *RECORD_FIELDS,
    ],
    "donor_cells": [("donor_id", ID), ("cell_id", ID)],
    "mail_cells": [("cell_id", ID), ("programme", TEXT)],
    **{
        table: [("centre_id", ID), *((name, pa.float64()) for name in cols)]
        for table, cols in STARTS.items()
    },
}

MISSING_NUMBERS = [None, float("nan"), float("inf"), float("-inf")]
MISSING_STRINGS = [None, "", " ", "\t", " ", "　 ", " ", "\x85"]
INVALID_DATES = [
    "1957-02-30",
    "1964-7-1",
    "2019-05-01 ",
    "0000-01-01",
    "1900-02-29",
    "２０１９-01-01",
    "2019-05-01T10",
    "soon",
]
EDGE_CASE_DATES = ["0001-01-01", "1582-10-10", "2000-02-29", "2049-12-31", "9999-12-31"]
INVALID_CODES = ["x", "0", "F ", "Ｍ", "S4", "01", "O", "it's", "${a}", "\\", "😀", "￮"]
CODES = {
    "pvastate": [" "] * 8 + ["P", "E"],
    "domain_code": ["U1", "U4", "S2", "S2", "T3", "R1", "C2"],
    "homeownr": ["H", "H", "U", " "],
    "gender": list("FFFMMMCJUA"),
    "major": [" "] * 6 + ["X"],
    "veterans": [" "] * 5 + ["Y"],
    "pepstrfl": [" ", "X"],
    "pcowners": [" ", "Y", "Y", "Y"],
    "mdmaud_r": list("XXXXCLD"),
    "mdmaud_f": list("XXXX125"),
    "mdmaud_a": list("XXXXLCMT"),
    "mdmaud": ["XXXX", "XXXX", "C1LM", "L5TM"],
}


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables as Parquet, and create any other missing tables as empty."""
    for name, fields in SCHEMAS.items():
        path = Path(table_path(output_dir, name))
        if name in tables or not path.exists():
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), pa.schema(fields)), path
            )
    return str(output_dir)


def make_valid_record(**overrides) -> dict:
    """Return a complete, valid record with any field overrides applied."""
    codes = {name: max(levels) for name, levels in CODES.items()}
    return (
        dict.fromkeys(MEASURES, 0.1)
        | codes
        | dict.fromkeys(DATE_TEXTS, "1960-05-01")
        | overrides
    )


def make_random_record(rng: Random) -> dict:
    record = {name: float(rng.randint(0, 12)) for name in MEASURES}
    record |= {
        name: round(rng.lognormvariate(2, 0.7), 4)
        for name in ("minramnt", "avggift", "lastgift")
    }
    record |= {
        "afc5": 2 * record["afc4"] + rng.randint(0, 2),
        "vc3": 20 - record["vc1"],
        "afc3": 0.0,
        "afc6": 0.3,
    }
    record |= {
        "eth7": rng.choice([0.0] * 9 + [-0.0, 4.0]),
        "eth11": record["eth10"],
        "hit": record["hit"] - 3,
    }
    record |= {name: rng.choice(levels) for name, levels in CODES.items()}
    record |= {
        name: f"{rng.randint(1925, 2000)}-0{rng.randint(1, 9)}-15"
        for name in DATE_TEXTS
    }
    for name in STUDY_COLUMNS:
        if rng.random() < (
            0.25 if name in ("income", "wealth2", "timelag", "dob") else 0.004
        ):
            record[name] = rng.choice(
                MISSING_NUMBERS if name in MEASURES else MISSING_STRINGS
            )
        elif name not in MEASURES and rng.random() < 0.03:
            edge_cases = (
                INVALID_DATES + EDGE_CASE_DATES if name in DATE_TEXTS else INVALID_CODES
            )
            record[name] = rng.choice(MISSING_STRINGS + edge_cases)
    if rng.random() < 0.02:
        record |= dict.fromkeys(
            rng.sample(["timelag", "hit", "lastgift", "fedgov"], 2),
            rng.uniform(200, 900),
        )
    return record


def make_csv_line(donor_id, record: dict, remark: str = " ") -> str:
    fields = [
        "" if record[name] is None else str(record[name]) for name in STUDY_COLUMNS
    ]
    return ",".join([str(donor_id), "7", "North", remark, *fields])


def parse_export_rows(files: dict[str, list[str]]) -> list[dict]:
    """Return one export row per line of the given files, in shuffled order."""
    lines = enumerate(
        (name, text) for name, file_lines in files.items() for text in file_lines
    )
    rows = [
        {"line_id": 3 * i, "file_name": name, "line_text": text}
        for i, (name, text) in lines
    ]
    return Random(7).sample(rows, len(rows))


def make_initial_centres(rng: Random) -> dict[str, list[dict]]:
    """Generate initial cluster centres with unordered IDs, including two identical centres and a distant outlier."""
    tables = {}
    for table, features in STARTS.items():
        points = [{name: rng.gauss(0, 1) for name in features} for _ in range(7)]
        points += [points[0], dict.fromkeys(features, -40.0)]
        tables[table] = [
            point | {"centre_id": i}
            for i, point in zip(rng.sample(range(-5, 2**40), 9), points)
        ]
    return tables


def make_separated_clusters(sizes: list[int]) -> pd.DataFrame:
    """Generate `(truth, x, y)` rows for up to four compact, well-separated clusters, the fourth much farther away."""
    centres = np.array([[0, 0], [20, 0], [0, 20], [100, 100]])
    labels = np.repeat(range(len(sizes)), sizes)
    x, y = (
        centres[labels] + np.random.default_rng(0).uniform(-0.7, 0.7, (len(labels), 2))
    ).T
    return pd.DataFrame({"truth": labels, "x": x, "y": y})
