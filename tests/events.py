"""Capture scan and shuffle metrics from Spark's event log for the jobs run inside a ``with`` block."""

import json
from collections import defaultdict
from contextlib import contextmanager

from shoplake.session import setting


@contextmanager
def logged_events(spark, folder):
    """Yield a list that is populated with Spark listener events when the block exits."""
    folder.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_dir_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log_file:
        events += map(json.loads, log_file)


@contextmanager
def shuffled_rows(spark, folder, unit="Records"):
    """Yield a list that is populated with each task's shuffle write size, in ``unit``, when the block exits."""
    shuffle_writes = []
    with logged_events(spark, folder) as events:
        yield shuffle_writes
    shuffle_writes += [
        task["Task Metrics"]["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in _filter_task_end_events(events)
    ]


@contextmanager
def scanned_rows(spark, folder):
    """Yield a function that, after the block exits, counts the rows scanned from paths containing a given name."""
    row_counts = defaultdict(int)
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"), logged_events(
        spark, folder
    ) as events:
        yield lambda name: sum(
            count for location, count in row_counts.items() if f"/{name}" in location
        )
    scan_locations = dict(
        scan
        for event in events
        if "sparkPlanInfo" in event
        for scan in _find_file_scans(event["sparkPlanInfo"])
    )
    for task in _filter_task_end_events(events):
        for accumulator in task["Task Info"]["Accumulables"]:
            if accumulator["ID"] in scan_locations:
                row_counts[scan_locations[accumulator["ID"]]] += int(
                    accumulator["Update"]
                )


def _filter_task_end_events(events):
    return (event for event in events if event["Event"] == "SparkListenerTaskEnd")


def _find_file_scans(node):
    """Yield the row count accumulator id and the location of each file scan in a query plan."""
    for metric in node["metrics"]:
        if "Location" in node["metadata"] and metric["name"] == "number of output rows":
            yield metric["accumulatorId"], node["metadata"]["Location"]
    for child in node["children"]:
        yield from _find_file_scans(child)
