from shoplake.operators import errors, monitoring
from shoplake.schemas import ERROR, REQUEST, RUN
from tests.rows import evaluate, create_df, values

NAN = float("nan")


def test_categorize_error_returns_first_matching_category(spark):
    messages = [
        "database connection lost",
        "invalid TOKEN",
        "invalid sql",
        "line one\ncannot parse",
        "author",
        "",
    ]
    categories = evaluate(
        spark, "message string", messages, errors.categorize_error("message")
    )
    assert [category.removesuffix("_error") for category in categories] == [
        "network",
        "authentication",
        "validation",
        "transformation",
        "authentication",
        "unknown",
    ]


def test_error_summary_contains_exactly_the_predefined_buckets(spark):
    error_records = [
        {"error_message": "invalid", "severity": "HIGH"},
        {"error_message": "", "category": "odd"},
    ]
    errors_df = create_df(spark, ERROR, error_records)
    summary = values(errors.summarize_errors(errors_df), "bucket", "error_count")
    assert len(summary) == 12
    assert {bucket: count for bucket, count in summary if count} == {
        "all": 2,
        "medium": 1,
        "validation_error": 1,
    }


def test_request_stats_handle_duplicates_and_invalid_durations(spark):
    measurements = [
        (1, 2.0, 10),
        (1, 2.0, 10),
        (2, 0.0, 10),
        (3, NAN, 10),
        (4, -1.0, None),
    ]
    column_names = "request_id", "duration_seconds", "record_count"
    requests_df = create_df(
        spark,
        REQUEST,
        [
            dict(zip(column_names, row), endpoint="orders", success=True)
            for row in measurements
        ],
    )
    stats_df = monitoring.compute_request_stats(requests_df)
    assert values(
        stats_df, "pages_analyzed", "total_records", "max_duration", "avg_throughput"
    ) == [(4, 30, 2.0, 2.5)]


def test_alerts_fire_only_when_thresholds_are_exceeded(spark):
    def create_run(run_id, end_time, record_count):
        return {
            "run_id": run_id,
            "start_time": "2024-01-01",
            "end_time": end_time,
            "records_processed": record_count,
        }

    def create_requests(run_id, failure_count, error, memory_mb):
        common_fields = {"run_id": run_id, "error": error, "memory_mb": memory_mb}
        return [
            {
                "request_id": run_id * 1000 + n,
                "success": n >= failure_count,
                **common_fields,
            }
            for n in range(200)
        ]

    runs_df = create_df(
        spark,
        RUN,
        [
            create_run(1, "2024-01-01 01:00", 50),
            create_run(2, "2024-01-01 01:00:01", 49),
            create_run(3, None, 201),
        ],
    )
    request_log = (
        create_requests(1, 10, "busy", 1024.0) * 2
        + create_requests(2, 11, "Bad Token", 1024.5)
        + create_requests(3, 0, "auth", NAN)
    )
    assert values(
        monitoring.build_run_alerts(runs_df, create_df(spark, REQUEST, request_log)),
        "run_id",
        "alert_name",
    ) == [
        (2, name)
        for name in (
            "authentication",
            "duration",
            "error_rate",
            "failed_requests",
            "memory",
            "volume_drop",
        )
    ]
