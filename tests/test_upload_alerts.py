"""Alerts on overdue uploads while the rows arrive in an unfavourable order."""

import datetime as dt

from frames import frame
from ledgerline.schema import INPUT_SCHEMAS
from ledgerline.sources.snapshots import SnapshotStore
from ledgerline.streaming.alerts import ALERT_TABLES, start_upload_alerts


def _upload(day, guid=None):
    moment = dt.datetime(2023, 5, day, tzinfo=dt.timezone.utc)
    return {"record_id": f"r{day}", "file_id": day, "instance_guid": guid, "created_on": int(moment.timestamp() * 1000)}


def test_alerts_rise_and_go_with_the_data(spark, scratch):
    eligible = spark.createDataFrame([("u", "s", "x")], "participant_id string, study_id string, external_id string")
    folders = {t: f"{scratch}/{t}" for t in ALERT_TABLES}

    def alerts(uploads, activities=()):
        for table, rows in zip(ALERT_TABLES, (activities, uploads)):
            frame(spark, INPUT_SCHEMAS[table], list(rows)).write.mode("append").parquet(folders[table])
        start_upload_alerts(spark, folders, eligible, scratch, f"{scratch}/checkpoint").awaitTermination()
        found = SnapshotStore(spark, f"{scratch}/alerts").read_stored().collect()
        assert all(r.user_id == "u" and r.study_id == "s" for r in found)
        return {r.instance_guid: r.arrived_on and r.arrived_on.day for r in found}

    done = [{"user_id": "u", "study_id": "s", "instance_guid": g, "finished_on": "2023-05-01T00:00:00.000Z"} for g in ("lost", "late", "timely")]
    done += [done[0], done[0] | {"user_id": "someone else"}, done[0] | {"instance_guid": "open", "finished_on": None}]
    assert alerts([_upload(8)], done) == {}  # the deadline itself is not over yet
    assert alerts([_upload(9)]) == {"lost": None, "late": None, "timely": None}
    assert alerts([_upload(20, "late"), _upload(8, "timely")]) == {"lost": None, "late": 20}
    assert alerts([_upload(21, "late"), _upload(9)]) == {"lost": None, "late": 20}
