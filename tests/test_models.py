"""Test that the models beat simple baselines on held-out data without leaking future data."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, mode, struct
from repeatscan.models.forecast import forecast_follow_ups
from repeatscan.models.person_match import (
    build_person_records,
    score_record_pairs,
    with_patient_id,
)
from repeatscan.models.request_scores import score_conversion, score_repeat_risk
from repeatscan.operators.persons import filter_named_requests
from repeatscan.queries import estimates
from repeatscan.queries.shared_sql import NAMED_REQUESTS, TIMELINE, utc_date
from repeatscan.settings import PERSON_KEY_COLUMNS
from repeatscan.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    parse_utc,
    request,
    run_sql,
    table,
    collect_tuples,
)

FEBRUARY = date(2024, 2, 1)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def compute_auc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(labels) - positives))


def assert_beats_flow_baseline(scored, label_col, labelled, start_date, end_date):
    """Assert that the model beats a baseline of each order flow's positive rate in training."""
    labelled = labelled.to_pandas().fillna({"order_flow": "(null)"})
    flow_rates = labelled[labelled.day < start_date].groupby("order_flow").label.mean()
    held_out = (
        labelled[labelled.day.between(start_date, end_date)]
        .set_index("id")
        .sort_index()
    )
    scored = scored.toPandas().set_index("request_id").sort_index()

    assert list(scored[label_col].items()) == list(held_out.label.items())
    assert scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(held_out.label.mean(), abs=0.04)
    baseline_auc = compute_auc(held_out.label, held_out.order_flow.map(flow_rates))
    assert compute_auc(held_out.label, scored.probability) > baseline_auc + 0.05


def probabilities(scored):
    return dict(collect_tuples(scored, "request_id", "probability"))


def test_conversion_beats_order_flow_baseline(spark, large_dir):
    sql = f"""
    SELECT id, order_flow, {utc_date("created_at")} AS day,
           EXISTS (FROM lab_orders WHERE request_uuid = uuid) AS label
    FROM requests
    """
    scored = estimates.conversion_model(spark, large_dir)
    assert_beats_flow_baseline(
        scored, "converted", run_sql(large_dir, sql), FEBRUARY, date.max
    )


def test_repeat_risk_beats_order_flow_baseline(spark, large_dir):
    sql = f"""
    SELECT id, order_flow, created_date AS day, lead(is_follow_up, 1, false) OVER (
        PARTITION BY first_key, last_key, dob, product_id ORDER BY micros, id
    ) AS label
    FROM ({TIMELINE})
    """
    scored = estimates.repeat_risk_model(spark, large_dir)
    labelled = run_sql(large_dir, sql)
    assert_beats_flow_baseline(
        scored, "repeated", labelled, date(2024, 1, 1), date(2024, 1, 29)
    )


def test_conversion_ignores_orders_of_scored_requests(spark, sample_dir):
    requests, orders = read_tables(spark, sample_dir, "requests", "lab_orders")
    training_uuids = requests.where(col("created_at") < parse_utc("2024-02-01")).select(
        "uuid"
    )
    training_orders = orders.join(
        training_uuids, expr("uuid = request_uuid"), "left_semi"
    )
    assert probabilities(
        score_conversion(requests, training_orders, FEBRUARY)
    ) == pytest.approx(probabilities(score_conversion(requests, orders, FEBRUARY)))


def test_repeat_risk_ignores_future_requests(spark, sample_dir):
    history = read_table(spark, sample_dir, "requests")
    scores = []
    for extra_rows in ([request(1)], [request(1), request(2, "2024-01-31 11:00")]):
        requests = history.union(table(spark, "requests", extra_rows))
        scored = score_repeat_risk(requests, date(2024, 1, 1), FEBRUARY)
        scores += collect_tuples(scored.where("request_id = 1"))
    assert [repeated for _, repeated, _ in scores] == [False, True]
    assert scores[0][2] == pytest.approx(scores[1][2])


@pytest.mark.parametrize(
    "training", [[], [request(1)]], ids=["no training rows", "one label"]
)
def test_conversion_handles_empty_or_single_class_training_data(spark, training):
    held_out_row = {"id": 9, "uuid": "u9", "created_at": parse_utc("2024-02-02")}
    requests = table(spark, "requests", [*training, held_out_row])
    scored = score_conversion(requests, table(spark, "lab_orders"), FEBRUARY)
    assert 0 <= probabilities(scored)[9] <= 1


def test_forecast_beats_trailing_mean_baseline(spark, large_dir):
    sql = f"SELECT product_id, created_date FROM ({TIMELINE}) WHERE is_follow_up"
    follow_ups = run_sql(large_dir, sql).to_pandas()
    is_recent = follow_ups.created_date.between(
        FEBRUARY - timedelta(days=28), FEBRUARY, "left"
    )
    means = follow_ups[is_recent].groupby("product_id").size() / 28
    counts = follow_ups.groupby(["product_id", "created_date"]).size()

    forecasts = estimates.follow_up_forecast(spark, large_dir).toPandas()
    assert len(forecasts) == 14 * len(means) and (forecasts.forecast >= 0).all()
    keys = zip(forecasts.product_id, forecasts.forecast_date)
    assert list(forecasts.actual_count) == [counts.get(key, 0) for key in keys]
    baseline_error = (
        (forecasts.product_id.map(means) - forecasts.actual_count).abs().sum()
    )
    assert (
        forecasts.forecast - forecasts.actual_count
    ).abs().sum() < 0.8 * baseline_error


def test_forecast_ignores_future_requests(spark, awkward_dir):
    requests = read_table(spark, awkward_dir, "requests")
    history = requests.where(col("created_at") < parse_utc("2024-02-01"))
    assert_same_rows(
        forecast_follow_ups(history, FEBRUARY).drop("actual_count"),
        forecast_follow_ups(requests, FEBRUARY).drop("actual_count"),
    )


def test_forecast_is_robust_to_duplicate_request_spike(spark, large_dir):
    def forecast_product_total(requests):
        forecasts = forecast_follow_ups(requests, FEBRUARY).where("product_id = 101")
        return forecasts.agg(F.sum("forecast")).first()[0]

    requests = read_table(spark, large_dir, "requests")
    spike = table(
        spark, "requests", [request(i, "2024-01-10 10:00") for i in range(20_000)]
    )
    baseline = forecast_product_total(requests)
    assert forecast_product_total(requests.union(spike)) == pytest.approx(
        baseline, rel=0.1
    )


def test_matching_tolerates_typos_and_wrong_or_missing_birth_dates(spark, sample_dir):
    # Synthetic patients: (first name, last name, birth date) of the original and its duplicate.
    birth_date = date(1971, 3, 9)
    matches = [
        (("Quillon", "Ashgrove", birth_date), ("Quilon", "Ashgorve", birth_date)),
        (("Marisela", "Thornquist", birth_date), ("Marisela", "Thornquist", None)),
        (("Oswin", "Belltower", birth_date), ("Oswyn", "Belltower", date(1971, 9, 3))),
        (("Ysolde", "Farrowmere", birth_date), ("Farrowmere", "Ysolde", birth_date)),
        (
            ("Caspian", "Underhollow", birth_date),
            ('Caspian "Cas"', " underhollow", birth_date),
        ),
    ]
    non_matches = [
        (
            ("Ingrith", "Wexcombe", birth_date),
            ("Barnaby", "Wexcombe", date(1999, 12, 24)),
        ),
        (
            ("Ulfried", "Yarrowby", birth_date),
            ("Ulfried", "Pendlewick", date(1950, 7, 1)),
        ),
    ]
    rows = [
        request(2 * i + side, first_name=first, last_name=last, dob=dob, facility_id=i)
        for i, pair in enumerate(matches + non_matches)
        for side, (first, last, dob) in enumerate(pair)
    ]
    requests = read_table(spark, sample_dir, "requests").union(
        table(spark, "requests", rows)
    )
    scored = score_record_pairs(build_person_records(requests)).where(
        "person_b = person_a + 1"
    )
    probability_by_person = dict(
        collect_tuples(scored, "person_a", "match_probability")
    )
    predictions = [
        probability_by_person.get(2 * i, 0) > 0.5
        for i in range(len(matches + non_matches))
    ]
    assert predictions == [True] * len(matches) + [False] * len(non_matches)


def generate_patient(rng):
    first, last = ("".join(rng.choices("bdfgklmnprstvzaeiou", k=8)) for _ in range(2))
    return {"first_name": first, "last_name": last, "dob": generate_birth_date(rng)}


def generate_birth_date(rng):
    return date(1935, 1, 1) + timedelta(rng.randrange(30_000))


def test_matching_finds_duplicates_regardless_of_name_frequency(spark, large_dir):
    corruptions = {
        "missing date": lambda patient: {"dob": None},
        "slipped date": lambda patient: {
            "dob": patient["dob"] + timedelta(rng.choice([-1, 365]))
        },
        "two typos": lambda patient: {"last_name": f"x{patient['last_name'][1:-1]}"},
        "typo in each": lambda patient: {
            name: patient[name][1:] for name in ("first_name", "last_name")
        },
    }
    rng, rows, case_by_pair = random.Random(0), [], {}
    for same_name_count in (0, 4, 19, 200):
        for kind, corrupt in [*corruptions.items()] * 20:
            patient = {**generate_patient(rng), "facility_id": -len(rows)}
            rows += [
                {
                    **patient,
                    "dob": generate_birth_date(rng),
                    "facility_id": rng.randrange(500),
                }
                for _ in range(same_name_count)
            ]
            case_by_pair[-len(rows) - 1, -len(rows)] = (kind, same_name_count)
            rows += [patient, patient | corrupt(patient)]
    injected = table(
        spark, "requests", [request(-i, **row) for i, row in enumerate(rows)]
    )
    scored = score_record_pairs(
        build_person_records(read_table(spark, large_dir, "requests").union(injected))
    )
    scored = collect_tuples(
        scored.where("person_b <= 0"), "person_a", "person_b", "match_probability"
    )
    match_counts = Counter(
        case_by_pair.get((a, b)) for a, b, probability in scored if probability > 0.5
    )
    assert {
        case: match_counts[case]
        for case in case_by_pair.values()
        if match_counts[case] < 0.95 * 20
    } == {}
    assert len(scored) < len(rows)


@pytest.mark.parametrize("at_the_largest_facility", [False, True])
def test_distinct_patients_with_same_name_are_not_merged(
    spark, large_dir, at_the_largest_facility
):
    requests = read_table(spark, large_dir, "requests")
    rng = random.Random(1)
    rows = []
    largest_facility_id = requests.agg(mode("facility_id")).first()[0]
    for same_name_count in (5, 20, 200):
        patient = generate_patient(rng)
        for i in range(same_name_count):
            facility_id = largest_facility_id if at_the_largest_facility else i
            dob = date(1940, 1, 1) + timedelta(127 * i)
            rows.append(
                request(-len(rows), **patient | {"dob": dob}, facility_id=facility_id)
            )
    patients = with_patient_id(requests.union(table(spark, "requests", rows)), 0.9)
    assert set(collect_tuples(patients.where("request_id <= 0"), "spelling_count")) == {
        (1,)
    }


def test_likely_patients_precision_and_recall_against_chart_audit(spark, large_dir):
    """Evaluate audited request pairs with different person keys, which only the model can link."""
    patients = estimates.likely_patients(spark, large_dir)
    requests, charts = read_tables(spark, large_dir, "requests", "chart_audit")
    audited = (
        filter_named_requests(requests)
        .join(charts, "request_id")
        .join(patients, "request_id")
    )
    rows = audited.select(
        "chart_id", "patient_id", struct(*PERSON_KEY_COLUMNS).alias("spelling")
    ).collect()

    def count_fuzzy_pairs(*keys):
        def count_pairs_by(*columns):
            group_sizes = Counter(
                tuple(row[column] for column in columns) for row in rows
            ).values()
            return sum(size * (size - 1) for size in group_sizes)

        return count_pairs_by(*keys) - count_pairs_by(*keys, "spelling")

    true_positives = count_fuzzy_pairs("chart_id", "patient_id")
    assert true_positives > 0.93 * count_fuzzy_pairs(
        "patient_id"
    ) and true_positives > 0.8 * count_fuzzy_pairs("chart_id")


def test_likely_patients_recover_held_out_requisition_links(spark, large_dir):
    """Person keys sharing a requisition number (not a model input) mostly map to one patient."""
    patients = estimates.likely_patients(spark, large_dir)
    patient_by_request = dict(collect_tuples(patients, "request_id", "patient_id"))
    sql = f"""
    SELECT a.id AS a, b.id AS b FROM ({NAMED_REQUESTS}) a JOIN ({NAMED_REQUESTS}) b USING (requisition_number)
    WHERE a.id < b.id AND (a.first_key, a.last_key, a.dob) IS DISTINCT FROM
                          (b.first_key, b.last_key, b.dob)
    """
    pairs = run_sql(large_dir, sql).to_pylist()
    assert sum(
        patient_by_request[p["a"]] == patient_by_request[p["b"]] for p in pairs
    ) > 0.9 * len(pairs)
    person_keys = run_sql(
        large_dir, f"SELECT DISTINCT first_key, last_key, dob FROM ({NAMED_REQUESTS})"
    )
    assert len(set(patient_by_request.values())) > 0.93 * person_keys.num_rows


@pytest.mark.parametrize(
    "model",
    [
        estimates.conversion_model,
        estimates.repeat_risk_model,
        estimates.follow_up_forecast,
        estimates.person_match_model,
    ],
)
def test_models_handle_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, model
):
    rows = collect_tuples(model(spark, awkward_dir))
    assert rows and all(None not in row and 0 <= row[-1] < float("inf") for row in rows)
    assert collect_tuples(model(spark, empty_dir)) == []
