import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoplake.cli import main
from shoplake.sources.synthetic import SampleShop
from tests.rows import NOW, values


def test_sample_orders_are_consistent_and_deterministic_per_seed(spark):
    shop = SampleShop(spark, NOW, order_count=500)
    rules = [
        "size(items) BETWEEN 1 AND 5",
        "forall(items, item -> item.total = item.price * item.quantity AND item.product_id BETWEEN 1 AND 50)",
        "discount_amount BETWEEN 0 AND round(amount * 0.2, 2)",
        "tax_amount = round((amount - discount_amount) * 0.15, 2)",
        "total_amount = amount - discount_amount + tax_amount + shipping_cost",
        "shipping_cost IN (0, 20, 50) AND customer_id BETWEEN 1 AND 100",
    ]
    assert shop.orders().agg(*(F.count_if(F.expr(rule)) for rule in rules)).first() == (
        500,
    ) * len(rules)
    assert values(shop.orders()) == values(
        SampleShop(spark, NOW, order_count=500).orders()
    )
    assert values(shop.products()) != values(SampleShop(spark, NOW, seed=1).products())


def test_pipeline_runs_end_to_end_on_sample_data(spark, warehouse, tmp_path, capsys):
    input_args = ["--input", str(tmp_path / "input")]
    warehouse_args = ["--warehouse", warehouse.root]
    main(["sample", "--output", str(tmp_path / "input"), "--orders", "30"])
    for command in (
        ["bronze", *input_args],
        ["silver"],
        ["gold"],
        ["check"],
        ["health"],
        ["runs"],
    ):
        main([*command, *warehouse_args])
    main(["stream", "sales-summary", *input_args, *warehouse_args])
    main(["query", "order_details", *input_args, "--output", str(tmp_path / "details")])
    stdout = capsys.readouterr().out
    assert "'fact_orders': 30" in stdout and "unhealthy" not in stdout
    assert values(warehouse.read("run_log"), "job_name", "status", "records_processed")[
        0
    ] == ("bronze", "SUCCESS", 180)
    assert warehouse.read("live_sales_summary").agg(F.sum("total_orders")).first() == (
        30,
    )
    assert (
        spark.read.parquet(str(tmp_path / "details"))
        .filter("customer_email IS NOT NULL")
        .count()
        == 30
    )


def test_load_failure_is_logged_and_raised(spark, warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        main(
            [
                "refresh",
                "--input",
                str(tmp_path / "nowhere"),
                "--warehouse",
                warehouse.root,
            ]
        )
    ((status, message),) = values(warehouse.read("run_log"), "status", "error_message")
    assert status == "FAILED" and "nowhere" in message
