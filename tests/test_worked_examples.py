"""Tests against hand-computed results on small synthetic datasets, independent of the SQL checks."""

from datetime import timedelta

from tests.checks import assert_same_rows, collect_rows
from tests.panels import HEADER, START, csv_line, make_person_record, write_panel
from wagepanel.plans import diagnostics, exploration, features, ingest, panel, quality


def test_error_by_group(spark, tmp_path):
    # Predictions are 1000 + 50 * 30 = 2500, minus 500 for the third. Residuals are 500, -1500, 0.
    wave = [
        make_person_record(),
        make_person_record(p05d01=1000, p03a03a=9),
        make_person_record(p05d01=2000, dominio=2),
    ]
    coefficients = [
        ("m", "intercepto", 1000.0),
        ("m", "edad", 50.0),
        ("m", "dominio=2", -500.0),
    ]
    data_dir = write_panel(tmp_path, {"2026T1": wave}, wage_equations=coefficients)
    assert collect_rows(diagnostics.error_by_group(spark, data_dir).drop("modelo")) == [
        ("dominio", "1", 2, 1000.0, -500.0, 1),
        ("dominio", "2", 1, 0.0, 0.0, 2),
        ("nivel_educativo", "4", 2, 250.0, 250.0, 1),
        ("nivel_educativo", "DESCONOCIDO", 1, 1500.0, -1500.0, 2),
    ]


def test_encode_features(spark, tmp_path):
    # Education level 5 is more frequent than 0. The three job categories tie and are sorted by code.
    train_records = [
        make_person_record(p03a03a=5, p05c16=3),
        make_person_record(p03a03a=5, p05c16=2),
        make_person_record(p03a03a=0, p05c16=1),
    ]
    test_records = [make_person_record(p03a03a=0, p05c16=3, dominio=2)]
    data_dir = write_panel(tmp_path, {"2025T2": train_records, "2026T1": test_records})
    (row,) = collect_rows(features.encode_features(spark, data_dir))
    assert row[4:] == (1, 2, 1, [30, 2.5, 40, 0, 1, 0, 0, 1, 0])


def test_duplicate_records(spark, tmp_path):
    # Both invalid area codes normalise to the same value. Null and non-null salaries conflict.
    first_wave = [
        make_person_record(dominio=8),
        make_person_record(dominio=9),
        make_person_record(num_persona=2),
    ]
    first_wave += [
        make_person_record(num_hogar=None),
        make_person_record(num_hogar=None),
        make_person_record(num_hogar=None, p05d01=None),
    ]
    data_dir = write_panel(
        tmp_path, {"2025T1": first_wave, "2025T2": [make_person_record(num_persona=2)]}
    )
    duplicates_df = quality.duplicate_records(spark, data_dir)
    assert_same_rows(
        collect_rows(
            duplicates_df.select(
                "num_hogar", "salario_mensual", "n_filas", "en_conflicto"
            )
        ),
        [(1, 3000.0, 2, False)] * 2
        + [(None, 3000.0, 3, True)] * 2
        + [(None, None, 3, True)],
    )


def test_merge_picks_latest_change_by_arrival_then_file_then_line(spark, tmp_path):
    arrival_times = {1: START, 2: START, 3: START - timedelta(seconds=1)}
    files = [
        (file_id, "a.csv", "2025T1", HEADER, received_at)
        for file_id, received_at in arrival_times.items()
    ]
    changes = {(1, 1): 1, (3, 9): 1, (1, 8): 2, (2, 1): 2, (2, 3): 3, (2, 10): 3}
    lines = [
        (*line_key, csv_line(num_persona=person_id))
        for line_key, person_id in changes.items()
    ]
    waves = {"2025T1": [make_person_record(), make_person_record(num_persona=4)]}
    data_dir = write_panel(tmp_path, waves, delivery_files=files, delivery_lines=lines)
    merged_df = ingest.merge_deliveries(spark, data_dir)
    assert_same_rows(
        collect_rows(merged_df.select("num_persona", "accion", "file_id", "line_no")),
        [
            (1, "updated", 1, 1),
            (2, "inserted", 2, 1),
            (3, "inserted", 2, 10),
            (4, "kept", None, None),
        ],
    )


def test_panel_transitions(spark, tmp_path):
    first_wave = [
        make_person_record(num_persona=person_id) for person_id in (1, 2, 3, 4, None)
    ]
    second_wave = [
        make_person_record(),
        make_person_record(num_persona=2, p05c16=5),
        make_person_record(num_persona=5, ocupados=None),
    ]
    second_wave += [
        make_person_record(num_persona=3),
        make_person_record(num_persona=3, ocupados=0),
    ]
    data_dir = write_panel(tmp_path, {"2025T1": first_wave, "2025T2": second_wave})
    transitions_df = panel.panel_transitions(spark, data_dir).filter(
        "periodo_hasta = '2025T2'"
    )
    states = ("asalariado", "otro_ocupado", "ambiguo", "ausente")
    assert_same_rows(
        [row[2:] for row in collect_rows(transitions_df)],
        [
            ("ausente", "no_ocupado", 1, 100.0),
            *(("asalariado", to_state, 1, 25.0) for to_state in states),
        ],
    )


def test_wave_drift(spark, tmp_path):
    # At 3000 the salary CDFs are 3/4 and 0. The area proportions differ by 1/4, 1/4 and 1/2.
    train_records = [
        make_person_record(p05d01=1000 * i, dominio=1 + i // 4) for i in (1, 2, 3, 4)
    ]
    test_records = [
        make_person_record(p05d01=3500),
        make_person_record(p05d01=4000, dominio=3),
    ]
    data_dir = write_panel(tmp_path, {"2025T1": train_records, "2026T1": test_records})
    drift = collect_rows(
        exploration.wave_drift(spark, data_dir).filter("distancia > 0")
    )
    assert_same_rows(drift, [("salario_mensual", 4, 2, 0.75), ("dominio", 4, 2, 0.5)])


def test_weighted_salary_estimates(spark, tmp_path):
    # In area 1 the lowest salary accounts for exactly half of the total weight.
    observations = [
        (1000, 30, 1),
        (2000, 10, 1),
        (6000, 20, 1),
        (7000, 140, 2),
        (9, 0, 2),
        (9, None, 3),
    ]
    wave = [
        make_person_record(p05d01=salary, factor=weight, dominio=area)
        for salary, weight, area in observations
    ]
    estimates_df = exploration.weighted_salary_estimates(
        spark, write_panel(tmp_path, {"2026T1": wave})
    )
    assert_same_rows(
        collect_rows(estimates_df.drop("periodo_archivo")),
        [
            ("1", 3, 60.0, 3000.0, 170_000 / 60, 1000.0),
            ("2", 1, 140.0, 7000.0, 7000.0, 7000.0),
            ("total", 4, 200.0, 4000.0, 5750.0, 7000.0),
        ],
    )
