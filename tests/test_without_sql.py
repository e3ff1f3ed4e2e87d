"""Queries whose results are not stated by reference SQL, checked against brute force."""

import json
import os
import re

import pandas as pd

from ledgerline.plans import jobs
from ledgerline.sources.tables import read_table


def _root():
    base = os.environ["TEST_DATA_DIR"]
    odd = os.path.join(base, "odd")
    return odd if os.path.isdir(odd) else os.path.join(base, "sf0.001")


def test_approximate_monthly_users_within_five_percent(spark):
    exact = {r["month_end"]: r["n_users"] for r in jobs.monthly_active_users(spark, _root()).collect()}
    approx = {r["month_end"]: r["n_users"] for r in jobs.approx_monthly_active_users(spark, _root()).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert (approx[month] == 0) == (n == 0)
        assert abs(approx[month] - n) <= 0.05 * n


def test_approximate_version_users_within_five_percent(spark):
    def key(r):
        return r["week_end"], r["os_name"], r["app_version"]

    exact = {key(r): r["users"] for r in jobs.app_version_users(spark, _root()).collect()}
    approx = {key(r): r["users"] for r in jobs.approx_app_version_users(spark, _root()).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert (approx[k] == 0) == (n == 0)
        assert abs(approx[k] - n) <= 0.05 * n


def test_approximate_weekly_medians_are_near_middle_values(spark):
    delays = jobs.record_delays(spark, _root()).toPandas()
    delays = delays[delays["started_on"].notna()]
    sunday = delays["started_on"].dt.normalize() + pd.to_timedelta(6 - delays["started_on"].dt.weekday, unit="D")
    delays["week_end"] = sunday.dt.date
    approx = jobs.approx_weekly_delay_medians(spark, _root()).toPandas().set_index("week_end")
    for name in ("completion_time_s", "export_delay_s", "upload_delay_s", "archive_delay_s"):
        for week, values in delays.groupby("week_end")[name]:
            values = sorted(v for v in values.dropna())
            got = approx.loc[week, name]
            if not values:
                assert got != got  # NaN: no values that week
                continue
            n = len(values)
            allowed = max(1, int(0.01 * n))
            middle = (n - 1) / 2
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - middle) for i in ranks) <= allowed + 0.5


def _flatten(obj, prefix=""):
    for k, v in obj.items():
        key = f"{prefix}{k}"
        if isinstance(v, dict):
            yield from _flatten(v, key + ".")
        elif v is None:
            yield key, None
        elif isinstance(v, bool):
            yield key, "true" if v else "false"
        elif isinstance(v, (dict, list)):
            yield key, json.dumps(v, separators=(",", ":"))
        else:
            yield key, str(v)


def _brute_force_pairs(text):
    legacy = re.fullmatch(r"ClientInfo \[(.*)\]", text, flags=re.S)
    pairs = {}
    if text.lstrip().startswith("{"):
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            pairs = dict(_flatten(obj))
    elif legacy and legacy.group(1):
        for part in legacy.group(1).split(", "):
            if "=" in part:
                k, v = part.split("=", 1)
                pairs[k] = v
    pairs.pop("type", None)
    return {k: (None if v == "null" else v) for k, v in pairs.items()}


def test_client_info_fields_match_a_python_parser(spark):
    texts = {r["client_info"] for r in read_table(spark, _root(), "archive_uploads", "client_info").collect()}
    want = {(t, k): v for t in texts if t is not None for k, v in _brute_force_pairs(t).items()}
    got = {(r["client_info"], r["key"]): r["value"] for r in jobs.client_info_fields(spark, _root()).collect()}
    assert got == want


def test_overview_counts_equal_tables_built_directly(spark):
    from pyspark.sql import functions as F

    from ledgerline.operators import funnel, latency

    ledger = jobs.scored_ledger(spark, _root())
    filled = ledger.withColumn("started_on", F.coalesce("started_on", "uploaded_on"))
    delays = latency.record_delays(filled)
    direct = {
        "presence_matrix": filled.count(),
        "presence_patterns": filled.select(*funnel.FUNNEL_STAGES).distinct().count(),
        "weekly_stage_rates": funnel.weekly_stage_rates(filled).count(),
        "stage_rates_by_dimension": funnel.stage_rates_by_dimension(filled).count(),
        "delay_medians": 4,
        "delay_density": latency.delay_density(delays).count(),
        "weekly_delay_medians": latency.weekly_delay_medians(delays).count(),
    }
    got = {r["report"]: r["n_rows"] for r in jobs.adherence_overview(spark, _root()).collect()}
    assert got == direct
