"""Builders for small test panels. All people, files and corrupted values are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

PERIODS = ("2025T1", "2025T2", "2025T3", "2025T4", "2026T1")
START = datetime(2026, 1, 4, 23, 30, tzinfo=UTC)

IDS = ("num_hogar", "num_persona")
CODES = ("p03a03a", "p05c16", "dominio")
BASE_EARNER_RECORD = {
    "num_hogar": 1,
    "num_persona": 1,
    "p05d01": 3000,
    "p02a03": 30,
    "p05c07a": 2,
    "p05c07b": 6,
    "p05h01a": 40,
    "p03a03a": 4,
    "p05c16": 2,
    "dominio": 1,
    "ocupados": 1,
    "factor": 100.1,
    "anio": 2025,
    "trimestre": 2,
}
HEADER = list(BASE_EARNER_RECORD)

# Columns stored as strings in each wave; the other HEADER columns are numeric.
TEXT_COLUMNS = {"2025T3": HEADER[2:], "2025T4": CODES}

_IGNORED_COLUMN_TYPES = {
    "fecha_entrevista": pa.timestamp("us", "UTC"),
    "observaciones": pa.string(),
}

_SCHEMAS = {
    "wave_periods": {
        "periodo_archivo": pa.string(),
        "anio_archivo": pa.int32(),
        "trimestre_calendario": pa.int32(),
        "uso": pa.string(),
    },
    "code_labels": dict.fromkeys(("campo", "codigo", "etiqueta"), pa.string()),
    "wage_equations": {
        "modelo": pa.string(),
        "termino": pa.string(),
        "coeficiente": pa.float64(),
    },
    "segment_centres": {
        "esquema": pa.string(),
        "segmento": pa.int32(),
        **dict.fromkeys(("edad", "antiguedad", "horas_semanales"), pa.float64()),
    },
    "delivery_files": {
        "file_id": pa.int64(),
        "archivo_origen": pa.string(),
        "periodo_archivo": pa.string(),
        "columnas": pa.list_(pa.string()),
        "recibido": pa.timestamp("us", "UTC"),
    },
    "delivery_lines": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
}

LOOKUPS = {
    "wave_periods": [
        ("2025T1", 2025, 1, "train"),
        ("2025T2", 2025, 2, "train"),
        ("2025T3", 2025, 3, "Test"),
        ("2025T4", 2025, 4, "train_final"),
        ("2026T1", 2026, 1, "test"),
    ],
    "code_labels": [
        ("nivel_educativo", "4", "Técnico"),
        ("dominio", "1", "Capital"),
        ("dominio", "2 ", "Padded code"),
        ("Dominio", "3", "Misspelt field"),
        ("dominio", "DESCONOCIDO", "Sin área"),
    ],
    "wage_equations": [
        ("flat", "intercepto", 3000.0),
        ("Flat", "intercepto", 3000.0),
        ("it's full", "intercepto", -900.25),
        ("it's full", "edad", 31.7),
        ("it's full", "antiguedad", 40.1),
        ("it's full", "horas_semanales", 22.3),
        ("it's full", "nivel_educativo=5", 1500.5),
        ("it's full", "dominio=DESCONOCIDO", -2700.0),
        ("odd terms", "Edad", 5.0),
        ("odd terms", "dominio= 1", 7.0),
        ("odd terms", "factor", 1.0),
    ],
    "segment_centres": [
        ("k1", 0, 40.0, 5.0, 40.0),
        ("k3", 2, 28.0, 2.5, 40.0),
        ("k3", 5, 32.0, 2.5, 40.0),
        ("k3", 7, 55.0, 12.0, 60.0),
        ("remote", 0, 25.0, 1.0, 30.0),
        ("remote", 1, 900.0, 900.0, 900.0),
        ("remote", 2, 50.0, 9.0, 50.0),
        ("remote", 3, 50.0, 9.0, 50.0),
    ],
    "delivery_files": [],
    "delivery_lines": [],
}


def make_person_record(**cells) -> dict:
    """Return a raw wage earner record with the given field overrides."""
    return {
        **BASE_EARNER_RECORD,
        "fecha_entrevista": START,
        "observaciones": None,
        **cells,
    }


def wave_table(records: list[dict], text_columns=()) -> pa.Table:
    """Build an Arrow table from raw person records. Strings in float columns become NaN."""
    columns = {}
    for name in HEADER:
        values = [record[name] for record in records]
        if name in text_columns:
            columns[name] = pa.array(
                [v if v is None else str(v) for v in values], pa.string()
            )
        elif name in IDS:
            columns[name] = pa.array(values, pa.int64())
        else:
            numbers = [
                math.nan if isinstance(value, str) else value for value in values
            ]
            columns[name] = pa.array(numbers, pa.float64())
    for name, data_type in _IGNORED_COLUMN_TYPES.items():
        columns[name] = pa.array([record[name] for record in records], data_type)
    return pa.table(columns)


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named lookup or delivery table."""
    schema = _SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )


def write_wave(data_dir: Path, period: str, records: list[dict]) -> None:
    """Write a wave with its period's schema; 2025T4 has uppercase columns in reverse order."""
    wave = wave_table(records, TEXT_COLUMNS.get(period, ()))
    if period == "2025T4":
        wave = wave.select(wave.column_names[::-1])
        wave = wave.rename_columns([name.upper() for name in wave.column_names])
    pq.write_table(wave, data_dir / f"wave_{period.lower()}.parquet")


def write_panel(
    data_dir: Path, waves: dict[str, list[dict]], **tables: list[tuple]
) -> str:
    """Write all input tables and return the directory path. Omitted waves are written empty."""
    data_dir.mkdir(exist_ok=True)
    for period in PERIODS:
        write_wave(data_dir, period, waves.get(period, []))
    for name, rows in {**LOOKUPS, **tables}.items():
        pq.write_table(table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_worker_records(count: int, seed: int) -> list[dict]:
    """Generate wage earners whose pay depends on the predictors, often rounded to hundreds."""
    rng, records = random.Random(seed), []
    for i in range(count):
        age = rng.randint(18, 65)
        education = rng.randint(0, 6)
        hours = rng.choice([20, 40, 44, 70])
        salary = (
            600
            + 90 * education**2
            + 15 * hours
            + 900 * (30 < age < 50)
            + rng.gauss(0, 150)
        )
        records.append(
            make_person_record(
                num_hogar=100 + seed * 3 + i // 3,
                num_persona=i % 3,
                p05d01=round(salary, rng.choice([-2, -2, 2])),
                p02a03=age,
                p05c07a=rng.randint(0, (age - 16) // 2),
                p05c07b=rng.randint(0, 11),
                p05h01a=hours,
                p03a03a=education,
                p05c16=rng.randint(1, 4),
                dominio=rng.randint(1, 3),
                factor=rng.choice([0.1, 0.2, 0.3, 250.55]),
                fecha_entrevista=START + timedelta(hours=rng.randint(-300, 300)),
            )
        )
    return records


EDGE_CASE_NUMBERS = [
    *(None, math.nan, math.inf, -math.inf, 0, -1, 1.5, 5.5, 11, 12, 15, 168, 169, 3e9),
    *(
        "",
        " ",
        "nan",
        "None",
        "inf",
        " 7 ",
        "7\t",
        "7\n",
        "\xa07",
        "3,500",
        "12d",
        "0x1p3",
    ),
    *(".5", "4.", ".", "+1", "1E+1", "1e", "１", "no sabe"),
]
EDGE_CASE_CODES = [
    *(None, math.nan, 0, 4.5, 9, 12_000_000),
    *("", " ", "\t", "nan", " nan ", "NaN", "None", "nan.0", ".0", " 2.0 ", "\xa02　"),
    *("02", "2.00", "2.0.0", "2 .0", "2\n", "a\nb", "é"),
]


def make_dirty_records() -> list[dict]:
    """Return one record per column and edge-case value, plus edge-case keys and dates."""
    overrides = [
        {name: value}
        for name in HEADER[2:]
        for value in (EDGE_CASE_CODES if name in CODES else EDGE_CASE_NUMBERS)
        if not (value == 3e9 and name in ("p05d01", "p02a03"))
    ]
    overrides += [
        {"p05c07a": math.inf, "p05c07b": -math.inf},
        {"p05c07a": 30, "p05c07b": 0},
        {"p05c07a": -0.0, "p05c07b": -0.0},
        {"fecha_entrevista": None},
        {"fecha_entrevista": datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)},
        {"observaciones": 'a "quote", a; break\r\nand\n✓ \\'},
    ]
    records = [
        make_person_record(num_hogar=5000 + i, **cells)
        for i, cells in enumerate(overrides)
    ]
    return records + [
        make_person_record(num_hogar=None),
        make_person_record(num_hogar=None),
        make_person_record(num_persona=None, p05d01=99_000),
        make_person_record(num_persona=None, p05d01=None),
        make_person_record(num_hogar=2**63 - 1, p05d01=99_000),
        make_person_record(num_hogar=2**53 + 1, num_persona=-(2**63)),
        make_person_record(num_hogar=7, p05c07a=None, p05c07b=3),
        make_person_record(num_hogar=7, p05c07a=3, p05c07b=None),
        make_person_record(num_hogar=8, p03a03a=8),
        make_person_record(num_hogar=8, p03a03a=9),
        make_person_record(num_hogar=9, ocupados=0),
        make_person_record(num_hogar=9),
        dict.fromkeys(make_person_record()),
    ]


def csv_line(header: list[str] = HEADER, **cells) -> str:
    """Return a wage earner record as a semicolon-delimited line in ``header`` order."""
    record = {**BASE_EARNER_RECORD, **cells}
    return ";".join(str(record.get((name or "").lower(), "x")) for name in header)


def json_line(**cells) -> str:
    """Return a wage earner record as a JSON line."""
    return json.dumps({**BASE_EARNER_RECORD, **cells})


def make_edge_case_deliveries() -> dict[str, list[tuple]]:
    """Return the valid and malformed files and lines that a field office might deliver."""
    duplicate_header = [
        "P05D01",
        None,
        *(name.upper() for name in reversed(HEADER)),
        "extra",
    ]
    files = [
        (1, "a.csv", "2025T1", HEADER, START),
        (2, "b.JSON", "2025T1", HEADER, START),
        (3, "c.d.CSV", "2026T1", duplicate_header, START - timedelta(days=1)),
        (4, "late.csv", "2025T1", HEADER, START - timedelta(days=90)),
        (5, "a.csv.bak", "2025T1", HEADER, START),
        (6, "break.csv\n", "2025T1", HEADER, START),
        (7, "padded.csv", "2025T1", [" factor", *HEADER[:11]], START),
        (8, "empty.csv", "2025T1", [], START),
        (9, "headless.json", "2025T1", None, START),
        (10, "undeclared.csv", None, HEADER, START),
        (11, "undeclared", None, None, START + timedelta(days=3)),
        (12, "misspelt.csv", "2025t1", HEADER, START),
    ]
    texts_by_file = {
        1: [
            *(
                csv_line(num_hogar=household)
                for household in (100, 101, 9999, 777, "", "1e2")
            ),
            *(
                csv_line(num_hogar=2**53 + 1, p05d01=value)
                for value in EDGE_CASE_NUMBERS
            ),
            *(csv_line(num_hogar="42.9", dominio=value) for value in EDGE_CASE_CODES),
            *(None, "", ";" * 13, csv_line() + ";", csv_line()[:9], json_line()),
        ],
        2: [
            json_line(num_hogar=100, p05d01=None),
            json_line(num_hogar=778.0, p03a03a=" 3.0", p05c16=1.0, dominio=2.5),
            json_line(
                num_hogar=779, p03a03a=True, p05c16=[2], dominio={"a": 1}, p05d01=False
            ),
            json_line(num_hogar=2**63 - 1, p05c16="true"),
            json_line(num_hogar=2**63),
            json_line().upper(),
            f" {json_line(num_hogar=780)} ",
            *(
                "{}",
                "null",
                "7",
                "",
                None,
                json_line()[:40],
                json_line() * 2,
                csv_line(),
            ),
            *(
                f"[{json_line()}]",
                f"{json_line()},{json_line()}]",
                json_line().replace('"', "'"),
            ),
        ],
        3: ["1" + csv_line(duplicate_header, num_hogar=781), csv_line()],
        4: [csv_line(num_hogar=101, p05d01=1), csv_line(num_hogar=102, p05d01=2)],
        **dict.fromkeys((5, 7, 10, 99), [csv_line()]),
    }
    lines = [
        (file_id, n, text)
        for file_id, texts in texts_by_file.items()
        for n, text in enumerate(texts, 1)
    ]
    return {"delivery_files": files, "delivery_lines": lines + lines[::3]}


def make_dirty_skewed_waves() -> dict[str, list[dict]]:
    """Return dirty waves skewed by one heavily duplicated person key. One wave is empty."""
    hot_key_records = [make_person_record(num_hogar=9999)] * 230 + [
        make_person_record(num_hogar=9999, p05d01=3100)
    ]
    waves = {
        period: generate_worker_records(90, seed)
        + make_dirty_records()
        + hot_key_records
        for seed, period in enumerate(PERIODS)
    }
    waves["2026T1"].append(make_person_record(num_hogar=4000, p03a03a=7))
    return {**waves, "2025T2": []}
