"""Catalog jobs: namespaces, a saved lookup with row changes, and a roster table whose
required columns and column order are enforced by this library.

Parquet tables in the session catalog accept ``NOT NULL`` but do not enforce it, and place a
column added ``AFTER`` another at the end. The roster helpers therefore record required columns
in a table property and check them on every append, and add a column at a position by rewriting
the table. Row changes to the zone lookup are saved in whole steps, so a failed write leaves the
table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.mutations import delete_rows, latest_per_key, merge_upsert, update_rows
from quarry.session import unique_name
from quarry.sources import read_table
from quarry.sources.saved import SavedTable

REQUIRED_PROPERTY = "quarry.required_columns"


# --------------------------------------------------------------------------- zone lookup

def clone_empty(spark: SparkSession, source_table: str, name: str) -> str:
    """A new table with the schema of ``source_table`` and no rows (the filter folds to an empty
    relation, so nothing is scanned)."""
    spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT * FROM {source_table} WHERE 1 = 0")
    return name


def zone_lookup_upsert(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Apply a change batch to a saved copy of the zone lookup, persisting each step:
    relabel unknown zones, delete id 265, then upsert the latest change per id."""
    table = SavedTable(spark, name or unique_name("zone_lookup"))
    table.replace(read_table(spark, data_dir, "zones").select("LocationID", "Borough", "Zone", "service_zone"))

    # Stage the change batch in a table cloned empty from the lookup, plus its change time.
    lookup = unique_name("zone_lookup_now")
    table.read().createOrReplaceTempView(lookup)
    staging = clone_empty(spark, lookup, unique_name("zone_changes"))
    spark.sql(f"ALTER TABLE {staging} ADD COLUMNS (change_ts timestamp_ntz)")
    updates = read_table(spark, data_dir, "zone_updates")
    updates.select("LocationID", "Borough", "Zone", "service_zone", "change_ts").write.insertInto(staging)

    table.replace(update_rows(table.read(), F.col("Borough") == "Unknown", {"Zone": F.lit("Unknown")}))
    table.replace(delete_rows(table.read(), F.col("LocationID") == 265))
    changes = latest_per_key(spark.table(staging).dropDuplicates(), "LocationID", "change_ts").drop("change_ts")
    table.replace(merge_upsert(table.read(), changes, "LocationID"))
    return table.read()


# --------------------------------------------------------------------------- roster table

ROSTER_COLUMNS = "taxi_driver_id bigint NOT NULL, first_name string, last_name string"


def create_table_if_absent(spark: SparkSession, name: str, ddl: str, required: list[str]) -> None:
    """``CREATE TABLE IF NOT EXISTS``; required columns are recorded in a table property, since
    parquet tables do not enforce ``NOT NULL``. A second call leaves the table and its rows alone."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
              f"TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{','.join(required)}')")


def required_columns(spark: SparkSession, name: str) -> list[str]:
    """Required columns recorded in a table's properties."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    value = props.get(REQUIRED_PROPERTY, "")
    return [c for c in value.split(",") if c]


def _column_ddl(spark: SparkSession, name: str, required: list[str]) -> list[str]:
    out = []
    for c in spark.catalog.listColumns(name):
        ddl = f"`{c.name}` {c.dataType}" + (" NOT NULL" if c.name in required else "")
        if c.description:
            ddl += " COMMENT '" + c.description.replace("'", "\\'") + "'"
        out.append(ddl)
    return out


def add_column_at(spark: SparkSession, name: str, column: str, data_type: str, comment: str | None,
                  position: int) -> str:
    """Add a column at a 1-based position; existing rows get NULL there.

    Spark places an added column last whatever ``AFTER`` says, so the table is rewritten: a new
    table with the wanted layout is filled from the old one, the old one is renamed aside (kept,
    as ``<name>__before_<id>``) and the new one renamed in. Nothing is deleted. Not atomic, and it
    rewrites every row; meant for small dimension tables. Returns the name the old table now has.
    """
    required = required_columns(spark, name)
    cols = _column_ddl(spark, name, required)
    new_col = f"`{column}` {data_type}" + (" COMMENT '" + comment.replace("'", "\\'") + "'" if comment else "")
    cols.insert(position - 1, new_col)
    names = [c.name for c in spark.catalog.listColumns(name)]
    select = names[: position - 1] + [f"CAST(NULL AS {data_type})"] + names[position - 1:]
    tmp = unique_name(f"{name}_rewrite")
    spark.sql(f"CREATE TABLE {tmp} ({', '.join(cols)}) USING parquet "
              f"TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{','.join(required)}')")
    spark.sql(f"INSERT INTO {tmp} SELECT {', '.join(select)} FROM {name}")
    before = unique_name(f"{name}__before")
    spark.sql(f"ALTER TABLE {name} RENAME TO {before}")
    spark.sql(f"ALTER TABLE {tmp} RENAME TO {name}")
    return before


def append_checked(spark: SparkSession, name: str, rows: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Append ``rows`` to ``name`` by position, refusing rows with a NULL in a required column.

    Refused rows are written to ``quarantine`` (when given) and never to the table; accepted
    rows still pass a ``raise_error`` guard, so a NULL can never slip into a required column.
    Returns the refused rows.
    """
    required = required_columns(spark, name)
    names = [c.name for c in spark.catalog.listColumns(name)]
    incoming = rows.toDF(*names)
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    refused = incoming.filter(missing)
    if quarantine:
        refused.write.format("parquet").mode("append").saveAsTable(quarantine)
    accepted = incoming.filter(~missing).select(*[
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}"))).otherwise(F.col(c)).alias(c)
        if c in required else F.col(c) for c in names])
    accepted.write.insertInto(name)
    return refused


def load_roster(spark: SparkSession, data_dir: str, name: str, quarantine: str | None = None) -> bool:
    """Create the roster if absent, place start_date second, append the drivers. Returns whether
    this call created the table."""
    created = not spark.catalog.tableExists(name)
    create_table_if_absent(spark, name, ROSTER_COLUMNS, ["taxi_driver_id"])
    create_table_if_absent(spark, name, ROSTER_COLUMNS, ["taxi_driver_id"])  # no-op when present
    if "start_date" not in [c.name for c in spark.catalog.listColumns(name)]:
        before = add_column_at(spark, name, "start_date", "timestamp", "first day of driving", 2)
        if created:  # the table set aside was made by this call a moment ago and is empty
            spark.sql(f"DROP TABLE {before}")
    drivers = read_table(spark, data_dir, "drivers").select("taxi_driver_id", "start_date", "first_name",
                                                            "last_name")
    append_checked(spark, name, drivers, quarantine)
    return created


def driver_roster_load(spark: SparkSession, data_dir: str, name: str | None = None, drop: bool = False) -> DataFrame:
    """Create the roster (required id), add start_date in second place, append the drivers and
    return the table's rows. Rows without an id go to a quarantine table. With ``drop`` the
    table, when this call created it, is dropped after its rows have been saved to a result
    table; a roster that existed before the call is never dropped."""
    name = name or unique_name("taxi_drivers")
    created = load_roster(spark, data_dir, name, quarantine=f"{name}_refused")
    if not (drop and created):
        return spark.table(name)
    result = unique_name(f"{name}_result")
    spark.table(name).write.format("parquet").saveAsTable(result)
    spark.sql(f"DROP TABLE {name}")
    return spark.table(result)


def describe_columns_of(spark: SparkSession, name: str) -> DataFrame:
    """Position, name, type, comment and nullability of each column, with nullability taken from
    the library's required-column property (the catalog reports every parquet column nullable)."""
    required = set(required_columns(spark, name))
    rows = [(i + 1, c.name, c.dataType, c.description, c.name not in required)
            for i, c in enumerate(spark.catalog.listColumns(name))]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string, comment string, "
                                       "nullable boolean")


def driver_table_describe(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Load the roster, then report its columns (position, name, type, comment, nullability)."""
    name = name or unique_name("taxi_drivers")
    load_roster(spark, data_dir, name, quarantine=f"{name}_refused")
    return describe_columns_of(spark, name)


def drivers_started_before_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows whose start date is before the day the job runs."""
    drivers = read_table(spark, data_dir, "drivers")
    before = F.to_date(F.col("start_date")) < F.current_date()
    return drivers.agg(F.count_if(before).alias("started"))


DRIVERS_STARTED_BEFORE_TODAY_SQL = """
select count(*) filter (where cast(start_date as date) < current_date) as started from drivers
"""


# --------------------------------------------------------------------------- namespaces

def namespace_bare_read(spark: SparkSession, data_dir: str, namespace: str = "tripdata") -> DataFrame:
    """Save the zone lookup as the table ``zones`` of a namespace (both created if absent), make the namespace
    current, read the lookup by its bare name, and restore the previous current namespace afterwards. A table
    ``zones`` that is there already keeps its place and gets the given rows instead of its own."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    zones, saved = read_table(spark, data_dir, "zones"), f"{namespace}.zones"
    if spark.catalog.tableExists(saved):
        zones.write.insertInto(saved, overwrite=True)
    else:  # a folder of its own, as the usual one may hold files of a catalog that is gone
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{unique_name('zones')}"
        zones.write.format("parquet").option("path", folder).saveAsTable(saved)
    previous = spark.catalog.currentDatabase()
    try:
        spark.catalog.setCurrentDatabase(namespace)
        current = spark.catalog.currentDatabase()
        bare = spark.table("zones")  # resolved now, against the current namespace
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return bare.agg(F.lit(current).alias("current_namespace"), F.count(F.lit(1)).alias("zone_rows"))


ZONE_LOOKUP_UPSERT_SQL = """
with z as (select LocationID, Borough, case when Borough = 'Unknown' then 'Unknown' else Zone end as Zone,
                  service_zone
           from zones where not coalesce(LocationID = 265, false)),
     u as (select distinct * from zone_updates),
     l as (select LocationID, Borough, Zone, service_zone from
             (select *, row_number() over (partition by LocationID order by change_ts desc) as rn from u)
           where rn = 1)
select z.LocationID,
       case when l.LocationID is not null then l.Borough else z.Borough end as Borough,
       case when l.LocationID is not null then l.Zone else z.Zone end as Zone,
       case when l.LocationID is not null then l.service_zone else z.service_zone end as service_zone
from z left join l on z.LocationID = l.LocationID
union all
select l.LocationID, l.Borough, l.Zone, l.service_zone from l
where l.LocationID is null or l.LocationID not in (select LocationID from z)
"""

DRIVER_ROSTER_LOAD_SQL = """
select taxi_driver_id, cast(start_date as timestamp) as start_date, first_name, last_name
from drivers where taxi_driver_id is not null
"""

DRIVER_TABLE_DESCRIBE_SQL = """
select * from (values (1, 'taxi_driver_id', 'bigint', null, false),
                      (2, 'start_date', 'timestamp', 'first day of driving', true),
                      (3, 'first_name', 'string', null, true),
                      (4, 'last_name', 'string', null, true))
  as t(position, col_name, data_type, comment, nullable)
"""

NAMESPACE_BARE_READ_SQL = "select 'tripdata' as current_namespace, count(*) as zone_rows from zones"
