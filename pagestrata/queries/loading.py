"""Envelope load queries: routing, layer loads, alliances, parent resolution and load auditing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagestrata.entities import (
    CHILD_ENTITIES,
    COUNTRY,
    ENTITIES,
    LAYERS,
    PERSON,
    STAGES,
    WEAPON,
    Entity,
)
from pagestrata.functions.payloads import has_details, parse_json_object
from pagestrata.operators import parents
from pagestrata.operators.alliances import (
    list_alliances,
    build_new_alliances,
    with_alliance_name,
)
from pagestrata.operators.entries import filter_by_entities
from pagestrata.operators.ids import assign_ids, highest_id
from pagestrata.operators.joins import lookup_join
from pagestrata.operators.routing import (
    RAW_KEY,
    accepted_envelopes,
    rejected_envelopes,
    route_envelopes,
)
from pagestrata.operators.summaries import describe_tables
from pagestrata.plans.enforcement import import_with_constraints
from pagestrata.plans.jobs import load_entities_in_order
from pagestrata.plans.linking import link_to_parents
from pagestrata.plans.load import load_envelopes
from pagestrata.plans.repair import open_repaired
from pagestrata.plans.runs import Run, logged_run, start_run
from pagestrata.queries.workspace import (
    copy_stored_warehouse,
    create_warehouse,
    output_path,
    read_with_alliance_name,
    write_output,
)
from pagestrata.schemas import TRACKED_TABLES
from pagestrata.scratch import materialize, scratch_space
from pagestrata.sources.inputs import read_table, read_tables
from pagestrata.sources.warehouse import Warehouse
from pagestrata.sqltext import quote, sql, union_all, with_columns


def envelope_routes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Route each envelope to the layers, the retry queue or the rejects, and write the rejects."""
    routed = route_envelopes(read_table(spark, sf_dir, "envelopes"))
    write_output(rejected_envelopes(routed).distinct(), output, "rejects")
    return routed.selectExpr("seq", *RAW_KEY, "route", "error").distinct()


def raw_layer_rows(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build and read the raw tables, which store the first envelope per key as a full JSON payload."""
    warehouse = load_into_new_warehouse(spark, sf_dir, output, ENTITIES, ["raw"])
    raw = union_all(
        warehouse.read(entity.table("raw"))
        .filter("origin = 'load'")
        .selectExpr("seq", "id_alliance", "payload", *entity.as_entry())
        for entity in ENTITIES
    )
    decode_expr = parse_json_object(
        "payload", "STRUCT<details STRUCT<name STRING>, error STRING>"
    )
    raw = with_country_item_columns(raw, read_table(spark, sf_dir, "envelopes"), "seq")
    raw_with_alliance = with_alliance_name(raw, warehouse.read("alliances"))
    return raw_with_alliance.selectExpr("*", f"{decode_expr} AS decoded").selectExpr(
        "seq",
        "entity",
        "alliance",
        "country_name",
        "country_link",
        "item_name",
        "item_link",
        "payload",
        "decoded.details IS NOT NULL AS payload_has_details",
        "decoded.error AS payload_error",
    )


def bronze_country_rows(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load countries into raw and bronze; return the typed rows with their raw row's ``seq``."""
    return _load_bronze_rows(spark, sf_dir, output, COUNTRY)


def bronze_person_rows(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load persons into raw and bronze; return the flattened rows with their raw row's ``seq``."""
    return _load_bronze_rows(spark, sf_dir, output, PERSON)


def bronze_weapon_rows(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load weapons into raw and bronze; return the flattened rows with their raw row's ``seq``."""
    return _load_bronze_rows(spark, sf_dir, output, WEAPON)


def countries_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load the country envelopes into an empty warehouse and return the silver countries."""
    return _load_silver_rows(spark, sf_dir, output, COUNTRY)


def persons_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load the person envelopes into an empty warehouse and return the silver persons."""
    return _load_silver_rows(spark, sf_dir, output, PERSON)


def weapons_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load the weapon envelopes into an empty warehouse and return the silver weapons."""
    return _load_silver_rows(spark, sf_dir, output, WEAPON)


def countries_incremental_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge country envelopes into a copy of the stored warehouse and report the inserts per key.

    Stub and seed countries are backfilled, but keep their original payload, which has no details.
    """
    warehouse, plan = _merge_into_copy(spark, sf_dir, output, COUNTRY)
    raw = warehouse.read("raw_countries").selectExpr(
        "id AS raw_id", f"{has_details('payload')} AS payload_has_details"
    )
    return lookup_join(plan, raw, ["raw_id"]).selectExpr(
        *_merge_report_columns(COUNTRY, "full_name", "total_deaths"),
        "payload_has_details",
    )


def persons_incremental_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge person envelopes into a copy of the stored warehouse and report the inserts per key."""
    _, plan = _merge_into_copy(spark, sf_dir, output, PERSON)
    return plan.selectExpr(*_merge_report_columns(PERSON, "full_name"))


def weapons_incremental_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge weapon envelopes into a copy of the stored warehouse and report the inserts per key."""
    _, plan = _merge_into_copy(spark, sf_dir, output, WEAPON)
    return plan.selectExpr(
        *_merge_report_columns(WEAPON, "full_name", "weapon_type", "caliber")
    )


def bucketed_incremental_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`persons_incremental_load`, but using a bucketed key table that later loads reuse."""
    warehouse = copy_stored_warehouse(spark, sf_dir, output, PERSON)
    warehouse.bucket_keys(int(spark.conf.get("spark.sql.shuffle.partitions")))
    plan = load_envelopes(
        Run(warehouse), read_table(spark, sf_dir, "envelopes"), [PERSON]
    )
    return _with_loaded_envelope_columns(plan).selectExpr(
        *_merge_report_columns(PERSON, "full_name")
    )


def repair_then_load_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the stored warehouse, merge all envelopes into it, and report the inserts per key.

    The report also shows whether each key is ``queued`` after the load, and the parent of each new raw person
    or weapon.
    """
    warehouse = open_repaired(
        spark,
        read_tables(spark, sf_dir, *TRACKED_TABLES),
        output_path(spark, output, "warehouse"),
    )
    return _merge_all_entities(warehouse, read_table(spark, sf_dir, "envelopes"))


def enforced_load_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Import the valid stored rows into a warehouse with key constraints, then merge all envelopes into it.

    Every write is audited before it is published, so a key whose stored rows were rejected is reloaded from
    scratch and no invalid rows are committed. Returns the same report as :func:`repair_then_load_job`.
    """
    root = output_path(spark, output, "warehouse")
    with scratch_space(spark):
        import_with_constraints(
            spark, read_tables(spark, sf_dir, *TRACKED_TABLES), root
        )
    return _merge_all_entities(
        Warehouse.open(spark, root), read_table(spark, sf_dir, "envelopes")
    )


def load_change_counts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load all envelopes as a logged run, and report its inserts, updates and deletes per table."""
    with logged_run(create_warehouse(spark, output), "load") as run, scratch_space(
        spark
    ):
        load_envelopes(run, read_table(spark, sf_dir, "envelopes"))
    return run.change_report()


def interrupted_load_resume(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Interrupt a load after the raw layer, resume it, then rerun it; report inserts and row counts per run."""
    envelopes = read_table(spark, sf_dir, "envelopes")
    root = create_warehouse(spark, output).root
    layer_tables = {
        entity.table(layer): (entity.name, layer)
        for entity in ENTITIES
        for layer in LAYERS
    }
    snapshots, insert_count_rows = {}, []

    def snapshot_layers(run: Run) -> None:
        for table, (entity, layer) in layer_tables.items():
            snapshot_name = f"{table} {run.run_id}"
            snapshots[snapshot_name] = run.warehouse.read(table).filter(
                "origin != 'stub'"
            )
            inserted = run.changes(table).inserted
            insert_count_rows.append(
                f"({quote(snapshot_name)}, {run.run_id}, '{entity}', '{layer}', {inserted}L)"
            )

    interrupted_run = start_run(Warehouse.open(spark, root), "load")
    with scratch_space(spark):
        load_envelopes(interrupted_run, envelopes, stages=["raw"])
    snapshot_layers(interrupted_run)
    for _ in range(2):
        with logged_run(Warehouse.open(spark, root), "load") as run, scratch_space(
            spark
        ):
            load_envelopes(run, envelopes)
        snapshot_layers(run)
    return sql(
        f"""SELECT run_no, entity, layer, inserted, row_count AS stored, status
            FROM VALUES {", ".join(insert_count_rows)} AS runs(table_name, run_no, entity, layer, inserted)
            JOIN $sizes USING (table_name) JOIN $log ON id = run_no""",
        sizes=describe_tables(snapshots),
        log=run.warehouse.read("run_log"),
    )


def alliance_extend(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Add the envelopes' new section names to a copy of the alliance table, and list the alliances by name."""
    stored_alliances = read_table(spark, sf_dir, "alliances")
    alliance_counts = materialize(
        sql(
            """SELECT alliance, min(seq) AS seq, count(DISTINCT seq) AS envelopes
               FROM $rows GROUP BY alliance""",
            rows=accepted_envelopes(read_table(spark, sf_dir, "envelopes")),
        )
    )
    inserts = build_new_alliances(
        assign_ids(alliance_counts, "seq", highest_id([stored_alliances])),
        stored_alliances,
    )
    warehouse = create_warehouse(
        spark, output, {"alliances": stored_alliances.unionByName(inserts)}
    )
    return sql(
        """SELECT alliance_name, a.id_alliance, s.id_alliance AS stored_id,
                  coalesce(envelopes, 0) AS envelopes, position
           FROM $listed a LEFT JOIN $stored s USING (alliance_name)
           LEFT JOIN $mentions ON alliance = alliance_name""",
        listed=list_alliances(warehouse.read("alliances")),
        stored=stored_alliances,
        mentions=alliance_counts,
    )


def parent_resolve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each person and weapon envelope to a stored country by link, falling back to name."""
    children = _read_accepted_children(spark, sf_dir).selectExpr(
        "seq", "entity", "alliance", "country_name", "country_link"
    )
    stored_parents = parents.get_stored_parents(
        **read_tables(spark, sf_dir, "raw_countries", "alliances")
    )
    resolved = parents.resolve_parents(children, stored_parents)
    return resolved.drop("country_name", "country_link").distinct()


def parent_stubs(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Insert stubs for missing parents into a copy of the countries; return the envelopes that reference one."""
    warehouse = create_warehouse(
        spark, output, read_tables(spark, sf_dir, "alliances", "raw_countries")
    )
    batch = link_to_parents(Run(warehouse), _read_accepted_children(spark, sf_dir))
    stubs = (
        warehouse.read("raw_countries")
        .filter(f"origin = 'stub' AND id >= {batch.ids.low}")
        .selectExpr(
            "id AS country_id",
            "seq AS stub_seq",
            "country_name AS stub_name",
            "link AS stub_link",
        )
    )
    children = batch.envelopes.selectExpr("seq", "alliance", "country_id")
    stub_children = lookup_join(children, stubs, ["country_id"], "inner")
    return stub_children.selectExpr(
        "* EXCEPT (country_id)", "seq = stub_seq AS created"
    ).distinct()


def load_into_new_warehouse(
    spark: SparkSession,
    folder: str,
    output: str | None,
    entities: Sequence[Entity],
    stages: Sequence[str] = STAGES,
) -> Warehouse:
    """Load the envelopes in ``folder`` into a new warehouse and return it."""
    warehouse = create_warehouse(spark, output)
    with scratch_space(spark):
        load_envelopes(
            Run(warehouse), read_table(spark, folder, "envelopes"), entities, stages
        )
    return warehouse


def with_country_item_columns(
    rows: DataFrame, envelopes: DataFrame, seq: str
) -> DataFrame:
    """Fill in the item columns, which country tables lack, from the rare country envelopes that have them."""
    with_items = filter_by_entities(envelopes, [COUNTRY]).filter(
        "item_name IS NOT NULL OR item_link IS NOT NULL"
    )
    items = with_items.selectExpr(
        f"seq AS {seq}", "struct(item_name, item_link) AS item"
    ).distinct()
    fill_exprs = {
        name: f"coalesce({name}, item.{name})" for name in ("item_name", "item_link")
    }
    return with_columns(lookup_join(rows, items, [seq]), **fill_exprs).drop("item")


def _merge_all_entities(warehouse: Warehouse, envelopes: DataFrame) -> DataFrame:
    plans = load_entities_in_order(warehouse, envelopes)
    countries = warehouse.read("raw_countries")
    seeds = countries.filter("origin = 'seed'").selectExpr(
        "id AS stored_raw_id", "'country' AS entity", "true AS seeded"
    )

    def build_entity_report(entity: Entity) -> DataFrame:
        queued_ids = (
            warehouse.read(entity.table("retry"))
            .selectExpr("raw_id", "true AS waiting")
            .distinct()
        )
        first_seq_expr, *other_exprs = _merge_report_columns(entity, "full_name")
        return lookup_join(
            _with_loaded_envelope_columns(plans[entity]), queued_ids, ["raw_id"]
        ).selectExpr(
            first_seq_expr,
            "entity",
            *other_exprs,
            "waiting IS NOT NULL AS queued",
            "IF(adds_raw, raw_country_id, NULL) AS id",
        )

    report = lookup_join(
        union_all(map(build_entity_report, ENTITIES)),
        seeds,
        ["stored_raw_id", "entity"],
    )
    report = with_columns(report, stored_raw_id="IF(seeded, NULL, stored_raw_id)").drop(
        "seeded"
    )
    return lookup_join(
        report,
        countries.selectExpr(
            "id", "country_name AS parent_name", "link AS parent_link"
        ),
        ["id"],
    ).drop("id")


def _merge_into_copy(
    spark: SparkSession, folder: str, output: str | None, entity: Entity
) -> tuple[Warehouse, DataFrame]:
    warehouse = copy_stored_warehouse(spark, folder, output, entity)
    plan = load_envelopes(
        Run(warehouse), read_table(spark, folder, "envelopes"), [entity]
    )
    return warehouse, _with_loaded_envelope_columns(plan)


def _with_loaded_envelope_columns(plan: DataFrame) -> DataFrame:
    return plan.selectExpr("*", "loaded.details", "loaded.item_name")


def _merge_report_columns(entity: Entity, *silver_columns: str) -> list[str]:
    """Return SQL expressions for each key's existing ids, insert flags and new ``silver_columns`` values."""
    return [
        "coalesce(throttled.seq, loaded.seq) AS first_seq",
        "alliance",
        "country_name",
        "link_key",
        "stored.raw_id AS stored_raw_id",
        "stored.bronze_id AS stored_bronze_id",
        *(f"adds_{layer} AS {layer}_inserted" for layer in LAYERS),
        *(
            f"IF(adds_silver, {entity.silver[name]}, NULL) AS {name}"
            for name in silver_columns
        ),
    ]


def _read_accepted_children(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_envelopes(
        filter_by_entities(read_table(spark, folder, "envelopes"), CHILD_ENTITIES)
    )


def _load_bronze_rows(
    spark: SparkSession, folder: str, output: str | None, entity: Entity
) -> DataFrame:
    warehouse = load_into_new_warehouse(
        spark, folder, output, [entity], ["raw", "bronze"]
    )
    raw = warehouse.read(entity.table("raw")).selectExpr(
        "id AS raw_id", "seq AS raw_seq"
    )
    bronze = read_with_alliance_name(warehouse, entity.table("bronze")).join(
        raw, "raw_id"
    )
    return bronze.selectExpr(
        "seq", "raw_seq", "alliance", *entity.entry_columns, *entity.bronze
    )


def _load_silver_rows(
    spark: SparkSession, folder: str, output: str | None, entity: Entity
) -> DataFrame:
    silver = read_with_alliance_name(
        load_into_new_warehouse(spark, folder, output, [entity]), entity.table("silver")
    )
    link_columns = [name for name in entity.entry_columns if name.endswith("link")]
    return silver.selectExpr(
        "seq", "alliance", "country_name", *link_columns, *entity.silver
    )
