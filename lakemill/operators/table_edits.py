"""Keyed table edits as snapshot-to-snapshot transforms: inserts with generated ids, last-wins
updates and deletes. A batch of requests applies as a whole, equal to applying the requests one
at a time in request order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.relational import with_next

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def _requests(requests: DataFrame, action: str) -> DataFrame:
    return requests.where((F.col("action") == action) & F.col("payload").isNotNull())


def inserted_rows(snapshot: DataFrame, requests: DataFrame, key: str = "id", order: str = "request_id",
                  high_water_mark: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """New rows of the insert requests with fresh ids, and the requests' columns named in ``keep``.

    New ids lie above every id of the snapshot and ``high_water_mark`` (that of earlier runs), grow
    with the request id, and are computed per row with no global sort: the distance from the first
    insert request is added to the start of a range. Ranges as wide as the inserts' request ids
    follow each other above the old ids, and the first that no request names an id of is taken. So
    no request can address a new row by chance, whatever ids it names.
    """
    is_insert = (F.col("action") == INSERT) & F.col("payload").isNotNull()
    inserts = requests.where(is_insert).agg(F.min(order).alias("first"), (F.max(order) - F.min(order) + 1).alias("width")) \
        .select(F.struct("first", "width")).scalar()
    mark = F.greatest(F.coalesce(snapshot.agg(F.max(key)).scalar(), F.lit(0)), F.lit(high_water_mark or 0)).cast("bigint")
    above = (F.col("payload.id") - mark - 1).alias("above")
    named = requests.where(F.col("payload.id") > mark).select(above, inserts["width"].alias("width")).selectExpr("above div width as range").distinct()
    after = named.select((F.col("range") + 1).alias("range")).unionByName(requests.sparkSession.range(1).withColumnRenamed("id", "range"))
    free = after.join(named, "range", "left_anti").agg(F.min("range")).scalar()
    return requests.where(is_insert).select(
        (mark + 1 + free * inserts["width"] + (F.col(order) - inserts["first"])).cast("bigint").alias(key),
        F.col("payload.name").alias("name"), F.col("payload.age").alias("age"), *keep)


def insert_rows(snapshot: DataFrame, requests: DataFrame, key: str = "id", order: str = "request_id",
                high_water_mark: int | None = None) -> DataFrame:
    """Snapshot plus one row per insert request."""
    return snapshot.unionByName(inserted_rows(snapshot, requests, key, order, high_water_mark))


def latest_updates(requests: DataFrame, order: str = "request_id") -> DataFrame:
    """Per id named by an update, the payload of the last update (partial aggregation, so an id
    with many updates costs one small row per task)."""
    ups = _requests(requests, UPDATE).where(F.col("payload.id").isNotNull())
    last = F.max_by(F.struct(F.col("payload.name").alias("name"), F.col("payload.age").alias("age")),
                    F.col(order))
    return ups.groupBy(F.col("payload.id").alias("__id")).agg(last.alias("__new"))


def update_rows(snapshot: DataFrame, requests: DataFrame, key: str = "id", order: str = "request_id") -> DataFrame:
    """Overwrite name and age from the last update per id; an omitted field becomes null, an
    unknown id adds nothing."""
    ups = latest_updates(requests, order)
    joined = snapshot.join(ups, snapshot[key] == ups["__id"], "left")
    hit = F.col("__id").isNotNull()
    return joined.select(snapshot[key],
                         F.when(hit, F.col("__new.name")).otherwise(snapshot["name"]).alias("name"),
                         F.when(hit, F.col("__new.age")).otherwise(snapshot["age"]).alias("age"))


def delete_rows(snapshot: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """Remove rows named by delete requests; unknown or null ids remove nothing. Ids are made
    distinct first (partially, per task), so an id deleted many times is one row in the join."""
    dels = (_requests(requests, DELETE).select(F.col("payload.id").alias("__id")).where(F.col("__id").isNotNull())
            .distinct())
    return snapshot.join(dels, snapshot[key] == dels["__id"], "left_anti")


def apply_requests(snapshot: DataFrame, requests: DataFrame, key: str = "id", order: str = "request_id",
                   high_water_mark: int | None = None) -> DataFrame:
    """New snapshot after a batch of insert, update and delete requests.

    No request names an inserted id, so updates and deletes only ever address rows of the old
    snapshot; a row deleted at any point is gone (an update after its delete does
    nothing, one before it is lost with the row); the last update wins for survivors.
    """
    survivors = delete_rows(update_rows(snapshot, requests, key, order), requests, key)
    return survivors.unionByName(inserted_rows(snapshot, requests, key, order, high_water_mark))


def request_history(snapshot: DataFrame, requests: DataFrame, key: str = "id", order: str = "request_id", time: str = "received_at",
                    high_water_mark: int | None = None) -> DataFrame:
    """Every version of every row with the time it was valid, after a batch of requests.

    Rows of the snapshot are first versions without a request or a start; each insert and update
    starts one, and the row's next update or its delete ends it. Requests count as in
    :func:`apply_requests`, whose result is the versions without an end.
    """
    started, ended = F.col(time).alias("valid_from"), F.col("__until").alias("valid_to")
    no_request = [F.lit(None).cast(requests.schema[c].dataType).alias(c) for c in (order, time)]
    inserts = inserted_rows(snapshot, requests, key, order, high_water_mark, keep=[order, time])

    changes = requests.where(F.col("action").isin(UPDATE, DELETE) & F.col("payload.id").isNotNull()).select(
        F.col("payload.id").alias(key), order, time, (F.col("action") == DELETE).alias("__ends"), F.col("payload.name").alias("name"), F.col("payload.age").alias("age"))
    deletes = changes.where("__ends").groupBy(key).agg(F.min(order).alias("__deleted"))
    counting = changes.join(snapshot.select(key), key, "left_semi").join(deletes, key, "left").where(
        F.col("__deleted").isNull() | (F.col(order) <= F.col("__deleted"))).drop("__deleted")
    first_change = counting.groupBy(key).agg(F.min_by(time, order).alias("__until"))

    old = snapshot.select(key, "name", "age", *no_request).join(first_change, key, "left")
    updated = with_next(counting, [key], order, time, "__until").where("not __ends").select(*old.columns)
    new = inserts.withColumn("__until", F.lit(None).cast(requests.schema[time].dataType)).select(*old.columns)
    return old.unionByName(updated).unionByName(new).select(key, order, "name", "age", started, ended)
