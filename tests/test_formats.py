"""Person files load identically in every format, and invalid files raise errors that name them."""

import csv
import json
import math
import re

import pyarrow.orc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from tests import panels
from tests.binary_files import (
    BYTECODE,
    DEFLATED,
    PLAIN,
    build_sav_bytes,
    build_workbook_bytes,
    build_xlsx_bytes,
)
from tests.checks import assert_same_rows, get_executed_plan, rows_moved, collect_rows
from wagepanel import errors
from wagepanel.plans.ingest import load_waves
from wagepanel.plans.quality import numeric_coercion_audit
from wagepanel.sources import sav, xlsx
from wagepanel.sources.formats import WaveFile, load_wave_files
from wagepanel.sources.importing import import_waves
from wagepanel.sources.lookups import build_study_calendar

# Synthetic records; the remarks field exercises CSV quoting, escaping and multiline parsing.
RECORDS = [
    panels.make_person_record(observaciones='a "quote", a; break\r\nand\n✓ \\'),
    panels.make_person_record(num_hogar=2**53, p05d01=1234.56, p03a03a=0, factor=1e-7),
    panels.make_person_record(
        num_persona=None, p05d01=None, dominio=4.5, ocupados=-0.5
    ),
    *panels.generate_worker_records(40, seed=1),
]


def write_file(path, records=RECORDS):
    """Write records in the format given by the file extension, varying column order and case."""
    names = ["observaciones", *reversed(panels.HEADER)]
    columns = {name.upper(): [record[name] for record in records] for name in names[1:]}
    match path.suffix.lower():
        case ".parquet":
            pq.write_table(panels.wave_table(records), path)
        case ".orc":
            pyarrow.orc.write_table(panels.wave_table(records).select(names), path)
        case ".csv":
            with path.open("w", newline="", encoding="utf-8") as out:
                rows = ([record[name] for name in names] for record in records)
                csv.writer(out).writerows([map(str.upper, names), *rows])
        case ".json":
            # The first line omits its null fields, so the full schema cannot be inferred from it.
            objects = (
                {n.upper(): r[n] for n in names if r[n] is not None} for r in records
            )
            path.write_text("\n".join(sorted(map(json.dumps, objects), key=len)))
        case ".sav":
            path.write_bytes(build_sav_bytes(columns))
        case _:
            path.write_bytes(build_xlsx_bytes(columns))
    return str(path)


def load(spark, path, period="2025T2"):
    return load_wave_files(
        spark, [WaveFile(str(path), period)], build_study_calendar(spark)
    )


def decode_rows(module, content, *names):
    batches = module.read_columns(
        content, lambda header: [header.index(name) for name in names]
    )
    return [
        row
        for columns in batches
        for row in zip(*(column.to_pylist() for column in columns))
    ]


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory):
    data_dir = panels.write_panel(
        tmp_path_factory.mktemp("formats"), {"2025T2": RECORDS}
    )
    return collect_rows(load_waves(spark, data_dir).drop("archivo_origen"))


@pytest.mark.parametrize(
    "suffix", [".parquet", ".orc", ".CSV", ".json", ".Sav", ".xlsx", ".xls"]
)
def test_all_formats_load_same_rows(spark, tmp_path, expected, suffix):
    df = load(spark, write_file(tmp_path / f"personas II{suffix}"))
    assert_same_rows(collect_rows(df.drop("archivo_origen")), expected)
    assert df.first().archivo_origen == f"personas II{suffix}"


def test_loads_wave_from_directory_of_part_files(spark, tmp_path, expected):
    wave_dir = tmp_path / "wave.sav"
    wave_dir.mkdir()
    for part in range(3):
        write_file(wave_dir / f"part-{part}.sav", RECORDS[part::3])
    write_file(wave_dir / "no-cases.sav", [])
    assert_same_rows(
        collect_rows(load(spark, wave_dir).drop("archivo_origen")), expected
    )


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "narrow.csv").write_text("NUM_HOGAR,num_persona\n1,1\n")
    with pytest.raises(errors.UnsupportedFormatError, match="wave.dta"):
        load(spark, tmp_path / "wave.dta")
    with pytest.raises(errors.MissingTableError, match="absent.csv"):
        load(spark, tmp_path / "absent.csv")
    with pytest.raises(
        errors.MissingColumnsError, match="narrow.csv lacks .*p05d01.*trimestre"
    ):
        load(spark, tmp_path / "narrow.csv")
    with pytest.raises(errors.UnknownPeriodError, match="2025t2"):
        load(spark, write_file(tmp_path / "wave.csv"), period="2025t2")


def test_json_keys_are_case_insensitive_across_part_files(spark, tmp_path, expected):
    wave_dir = tmp_path / "wave.json"
    wave_dir.mkdir()
    for part, case_fn in enumerate((str.lower, str.upper, str.title)):
        objects = (
            {case_fn(name): row[name] for name in panels.HEADER}
            for row in RECORDS[part::3]
        )
        (wave_dir / f"{part}.json").write_text("\n\n".join(map(json.dumps, objects)))
    assert_same_rows(
        collect_rows(load(spark, wave_dir).drop("archivo_origen")), expected
    )


@pytest.mark.parametrize("suffix", [".csv", ".json"])
def test_codebook_coercion_applies_with_explicit_schema(spark, tmp_path, suffix):
    records = [
        panels.make_person_record(
            p05d01="12d", p03a03a=4.0, ocupados=1.0, dominio=math.nan
        ),
        panels.make_person_record(p05d01=math.inf, num_hogar=2**63 - 1, dominio=2.0),
    ]
    schema_ddl = (
        "num_hogar bigint, p05d01 double, p03a03a int, ocupados int, dominio double"
    )
    path = write_file(tmp_path / f"wave{suffix}", records)
    file = WaveFile(path, "2025T2", StructType.fromDDL(schema_ddl))
    df = load_wave_files(spark, [file], build_study_calendar(spark))
    actual = df.select(
        "num_hogar", "salario_mensual", "nivel_educativo", "ocupado", "dominio"
    )
    assert_same_rows(
        collect_rows(actual),
        [(1, None, "4", 1, None), (2**63 - 1, math.inf, "4", 1, "2")],
    )


# Synthetic malformed records; the tests insert each one between valid lines.
CSV_LINE = panels.csv_line().replace(";", ",") + ",remark"
JSON_LINE = panels.json_line()
MALFORMED_FILES = {
    "cut.csv": CSV_LINE[:20],
    "run-together.csv": CSV_LINE * 2,
    "open-first-cell.csv": '"' + CSV_LINE,
    "open-last-cell.csv": CSV_LINE.replace("remark", '"remark'),
    "opened-twice.csv": "\n".join([CSV_LINE.replace("remark", '"remark')] * 2),
    "cut.json": JSON_LINE[:40],
    "run-together.json": JSON_LINE * 2,
}


@pytest.mark.parametrize("name", MALFORMED_FILES)
def test_malformed_record_raises_with_file_name(spark, tmp_path, name):
    first = (
        ",".join([*panels.HEADER, "observaciones"])
        if name.endswith("csv")
        else JSON_LINE
    )
    valid = CSV_LINE if name.endswith("csv") else JSON_LINE
    (tmp_path / name).write_text(
        "\n".join([first, valid, MALFORMED_FILES[name], valid, valid])
    )
    with pytest.raises(Exception, match=f"/{name}"):
        load(spark, tmp_path / name).select("num_hogar").collect()


# More synthetic lines than the JSON reader samples before loading.
MANY_JSON_LINES = [JSON_LINE] * 5_000


def test_json_file_is_read_and_parsed_once(spark, tmp_path):
    (tmp_path / "wave.json").write_text("\n".join(MANY_JSON_LINES))
    with rows_moved(spark) as metrics:
        plan = get_executed_plan(load(spark, tmp_path / "wave.json"))
    assert metrics["read"] // len(MANY_JSON_LINES) == 1
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("damage", ["cut.json", "run-together.json"])
def test_malformed_json_beyond_sample_fails_queries_and_import(spark, tmp_path, damage):
    path = tmp_path / "wave I+II 100%.json"
    path.write_text("\n".join([*MANY_JSON_LINES, MALFORMED_FILES[damage], JSON_LINE]))
    message = re.escape(f"/{path.name} has a line that is not one JSON object")
    with pytest.raises(Exception, match=message):
        load(spark, path).count()
    with pytest.raises(Exception, match=message):
        load(spark, path).filter("num_hogar > 0").select("edad").collect()
    files = [
        WaveFile(write_file(tmp_path / "good.csv"), "2025T1"),
        WaveFile(str(path), "2025T2"),
    ]
    with pytest.raises(errors.MalformedFileError, match=message):
        import_waves(spark, files, str(tmp_path / "data"))
    assert not (tmp_path / "data").exists()


def test_json_column_is_detected_on_any_line(spark, tmp_path):
    # Synthetic lines without a salary, including a lone null ID, an empty object and a blank line.
    no_salary_line = json.dumps({name: 1 for name in panels.HEADER if name != "p05d01"})
    lines = [*[no_salary_line] * len(MANY_JSON_LINES), '{"num_hogar": null}', "{}", " "]
    path = tmp_path / "wave.json"
    path.write_text("\n".join(lines))
    with pytest.raises(errors.MissingColumnsError, match="wave.json lacks .* p05d01$"):
        load(spark, path)
    for lines_with_salary in (['{"P05D01": 7}', *lines], [*lines, '{"P05D01": 7}']):
        path.write_text("\n".join(lines_with_salary))
        counts = load(spark, path).groupBy("num_hogar", "salario_mensual").count()
        assert_same_rows(
            collect_rows(counts), [(1, None, 5_000), (None, None, 2), (None, 7.0, 1)]
        )


def test_binary_file_missing_required_columns_raises_with_file_name(spark, tmp_path):
    (tmp_path / "narrow.sav").write_bytes(build_sav_bytes({"num_hogar": [1]}))
    with pytest.raises(
        PythonException, match="narrow.sav lacks the required columns num_persona"
    ):
        load(spark, tmp_path / "narrow.sav").collect()


def test_imported_files_load_as_waves(spark, tmp_path, expected):
    suffixes = dict(zip(panels.PERIODS, [".xlsx", ".sav", ".csv", ".json", ".orc"]))
    files = [
        WaveFile(write_file(tmp_path / f"{p}{suffix}"), p)
        for p, suffix in suffixes.items()
    ]
    data_dir = str(tmp_path / "data")
    row_counts = import_waves(spark, files, data_dir)
    assert dict(row_counts.collect()) == dict.fromkeys(panels.PERIODS, len(RECORDS))
    second_wave = load_waves(spark, data_dir).filter("periodo_archivo = '2025T2'")
    assert_same_rows(collect_rows(second_wave.drop("archivo_origen")), expected)


def test_numeric_parsing_on_import_preserves_load_and_audit_results(
    spark, awkward_panel, tmp_path
):
    files = [
        WaveFile(f"{awkward_panel}/wave_{p.lower()}.parquet", p) for p in panels.PERIODS
    ]
    import_waves(spark, files, str(tmp_path))
    assert (
        dict(spark.read.parquet(f"{tmp_path}/wave_2025t3.parquet").dtypes)["p05d01"]
        == "double"
    )
    for job in (load_waves, numeric_coercion_audit):
        assert_same_rows(
            collect_rows(job(spark, str(tmp_path))),
            collect_rows(job(spark, awkward_panel)),
        )


def test_import_overwrites_only_with_replace_and_valid_input(spark, tmp_path):
    existing_path = write_file(tmp_path / "wave_2025t1.parquet")
    with pytest.raises(errors.InputError, match="would replace"):
        import_waves(
            spark, [WaveFile(f"file://{existing_path}", "2025T1")], str(tmp_path)
        )
    with pytest.raises(errors.InputError, match="one file"):
        import_waves(
            spark, [WaveFile(n, "2025T1") for n in ("a.csv", "b.csv")], str(tmp_path)
        )
    reissue = [WaveFile(write_file(tmp_path / "reissue.csv", RECORDS[:2]), "2025T1")]
    with pytest.raises(errors.InputError, match="already exist"):
        import_waves(spark, reissue, str(tmp_path))
    (tmp_path / "cut.sav").write_bytes(b"$FL2")
    truncated = [WaveFile(str(tmp_path / "cut.sav"), "2025T1")]
    with pytest.raises(PythonException, match="cut.sav"):
        import_waves(spark, truncated, str(tmp_path), replace=True)
    assert pq.read_table(existing_path).num_rows == len(RECORDS)
    assert import_waves(spark, reissue, str(tmp_path), replace=True).collect() == [
        ("2025T1", 2)
    ]


def test_csv_with_one_line_per_row_is_splittable(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    path = write_file(tmp_path / "wave.csv", RECORDS[1:])
    file = WaveFile(path, "2025T2", one_line_per_row=True)
    df = load_wave_files(spark, [file], build_study_calendar(spark))
    assert df.rdd.getNumPartitions() > 2
    assert_same_rows(collect_rows(df), collect_rows(load(spark, path)))


@pytest.mark.parametrize("order", ["<", ">"])
@pytest.mark.parametrize("compression", [PLAIN, BYTECODE, DEFLATED])
def test_sav_decodes_all_compressions_and_byte_orders(compression, order):
    columns = {
        "a_name_over_eight_letters": [1, 2.5, None, 99, -math.inf],
        "skipped": ["x"] * 5,
        "ranged": [97, 98, 98.5, 99, 3000],
        "text": ["año número", "", " 4.0", "NS", "12345678"],
    }
    missing = {"a_name_over_eight_letters": [99], "ranged": (98, 99), "text": ["NS"]}
    content = build_sav_bytes(columns, compression, order, missing)
    assert decode_rows(sav, content, "text", "a_name_over_eight_letters", "ranged") == [
        ("año número", "1", "97"),
        ("", "2.5", None),
        (" 4.0", None, None),
        (None, None, None),
        ("12345678", "-1e999", "3000"),
    ]


@pytest.mark.parametrize("compression", [PLAIN, BYTECODE])
def test_sav_decodes_rows_across_chunk_boundaries(monkeypatch, compression):
    monkeypatch.setattr(sav, "_WORDS_PER_CHUNK", 5)
    columns = {
        name: [n * factor for n in range(200)]
        for name, factor in zip("abc", (1, 3, 1000))
    }
    rows = decode_rows(sav, build_sav_bytes(columns, compression), "a", "c")
    assert rows == [(str(n), str(n * 1000)) for n in range(200)]


@pytest.mark.parametrize("length", [0, 100, 200, -8])
def test_sav_rejects_truncated_file(length):
    content = build_sav_bytes({"a": [1000.5] * 9})
    with pytest.raises(errors.UnsupportedFormatError):
        decode_rows(sav, content[:length], "a")


def test_xlsx_decodes_all_cell_types():
    shared_strings = "<si><t>first</t></si><si><r><t>se</t></r><r><t>cond</t></r></si>"
    rows_xml = (
        '<row><c r="B1" t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>'
        '<row><c r="A2"><v>9</v></c><c><f>1+1</f><v>2</v></c><c r="AB2" t="e"><v>#N/A</v></c></row>'
        '<row/><row><c r="AB4" t="inlineStr"><is><t> a &amp; b</t></is></c></row>'
        '<row><c r="B5" s="1"/></row>'
    )
    actual = decode_rows(
        xlsx, build_workbook_bytes(rows_xml, shared_strings), "first", "second"
    )
    assert actual == [("2", None), (None, None), (None, " a & b")]


def test_legacy_xls_raises_with_conversion_hint():
    with pytest.raises(errors.UnsupportedFormatError, match="save it as .xlsx"):
        decode_rows(xlsx, bytes.fromhex("d0cf11e0a1b11ae1"), "a")
