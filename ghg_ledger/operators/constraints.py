"""Report violations of the constraints declared in :mod:`ghg_ledger.schemas` and validate new rows against them."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.functions.values import has_unexpected_payload
from ghg_ledger.operators.keyed import null_safe_join
from ghg_ledger.schemas import ACTIVITY_KEY, TABLES, VALUE_KEY, Field, Table
from ghg_ledger.sources.tables import create_literal_df

TableReader = Callable[[str], DataFrame]

# Maps each uniqueness rule to its table, row filter and natural key columns.
NATURAL_KEYS = {
    "version": ("dim_versiones", "true", ("nombre_version",)),
    "version_activa": ("dim_versiones", "activa", ("activa",)),
    "departamento": ("dim_departamentos", "true", ("codigo_dep",)),
    "categoria": ("dim_categorias_ipcc", "true", ("codigo_ipcc",)),
    "variable": ("dim_variables_etf", "true", ("variable_uid",)),
    "valor": ("fact_valores_etf", "true", ("version_id", *VALUE_KEY)),
    "actividad": ("fact_datos_actividad", "true", ("version_id", *ACTIVITY_KEY)),
    "staging": (
        "raw_afolu_datos",
        "true",
        ("anho", "departamento", "municipio", "codigo_ipcc", "tipo_dato_actividad"),
    ),
}


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _is_disallowed(field: Field) -> Column:
    """Return whether a value is outside the field's allowed range or list, or null if the value is null."""
    value = F.col(field.name)
    if isinstance(field.allowed, range):
        return ~value.between(field.allowed[0], field.allowed[-1])
    return ~value.isin(*field.allowed)


def _as_violations(df: DataFrame, table: Table, field: Field) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS tabla",
        f"bigint({table.id_column}) AS fila_id",
        f"'{field.name}' AS columna",
        f"string({field.name}) AS valor",
    )


def find_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the column name in ``columna``."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.isnull(column), column) for column in columns])
    )
    incomplete = df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
    return incomplete.withColumn("columna", F.explode(null_columns))


def find_domain_violations(
    read_table: TableReader, table_names: Iterable[str] = TABLES
) -> DataFrame:
    """Return the values in the given tables that are outside their allowed range or list, ignoring nulls."""
    return _union(
        _as_violations(
            read_table(name).filter(_is_disallowed(field)), TABLES[name], field
        )
        for name in table_names
        for field in TABLES[name].fields
        if field.allowed
    )


def _parent_keys(read_table: TableReader, field: Field) -> DataFrame:
    parent_table, column = field.parent
    return read_table(parent_table).select(F.col(column).alias(field.name))


def _find_table_orphans(
    read_table: TableReader, table: Table, foreign_keys: Sequence[Field]
) -> DataFrame:
    df = read_table(table.name).select(
        table.id_column, *(field.name for field in foreign_keys)
    )
    violations = []
    for field in foreign_keys:
        exists_flag = f"_known_{field.name}"
        df = null_safe_join(
            df,
            _parent_keys(read_table, field)
            .distinct()
            .withColumn(exists_flag, F.lit(1)),
            [field.name],
            "left",
        )
        violation = F.expr(
            f"struct('{field.name}' AS columna, string({field.name}) AS valor)"
        )
        violations.append(
            F.when(F.isnotnull(field.name) & F.isnull(exists_flag), violation)
        )
    id_columns = F.lit(table.name).alias("tabla"), F.col(table.id_column).cast(
        "bigint"
    ).alias("fila_id")
    orphans = df.filter(F.coalesce(*violations).isNotNull())
    return orphans.select(*id_columns, F.inline(F.array(*violations))).filter(
        "columna IS NOT NULL"
    )


def find_foreign_key_violations(
    read_table: TableReader, table_names: Iterable[str] = TABLES
) -> DataFrame:
    """Return the foreign key values in the given tables that are missing from their parent table, ignoring nulls.

    All foreign keys of a table are checked in a single scan.
    """
    foreign_keys = {
        name: [field for field in TABLES[name].fields if field.parent]
        for name in table_names
    }
    return _union(
        _find_table_orphans(read_table, TABLES[name], fields)
        for name, fields in foreign_keys.items()
        if fields
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key as JSON, along with whether it contains a null and its row count."""
    duplicates = df.groupBy(*keys).agg(F.count("*").alias("filas")).filter("filas > 1")
    return duplicates.select(
        F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}).alias("clave"),
        F.expr(" OR ".join(f"{key} IS NULL" for key in keys)).alias("con_nulo"),
        "filas",
    )


def find_uniqueness_violations(
    read_table: TableReader, rules: Mapping[str, tuple] = NATURAL_KEYS
) -> DataFrame:
    """Return the duplicate keys for each rule, including keys with nulls, which a database would accept."""
    return _union(
        find_duplicate_keys(read_table(name).filter(row_filter), keys).select(
            F.lit(rule).alias("regla"), "*"
        )
        for rule, (name, row_filter, keys) in rules.items()
    )


def summarize_uniqueness_violations(
    violations: DataFrame, rules: Iterable[str] = NATURAL_KEYS
) -> DataFrame:
    """Count duplicate keys and excess rows per rule, with zeros for rules that have no violations."""
    counts = violations.groupBy("regla").agg(
        F.expr("count_if(NOT con_nulo) AS claves_repetidas"),
        F.expr("sum(filas - 1) FILTER (WHERE NOT con_nulo) AS filas_sobrantes"),
        F.expr("count_if(con_nulo) AS claves_con_nulo"),
        F.expr("sum(filas - 1) FILTER (WHERE con_nulo) AS filas_con_nulo"),
    )
    all_rules = create_literal_df(
        violations.sparkSession, [(rule,) for rule in rules], "regla string"
    )
    return all_rules.join(counts, "regla", "left").fillna(0)


def _with_value_error(table: Table, df: DataFrame) -> DataFrame:
    """Add ``error`` with the first not-null violation or, if there is none, the first domain violation."""
    errors = [
        F.when(F.isnull(field.name), f"{field.name} is required")
        for field in table.fields
        if field.required
    ]
    errors += [
        F.when(_is_disallowed(field), f"{field.name} is not allowed")
        for field in table.fields
        if field.allowed
    ]
    return df.withColumn("error", F.coalesce(*errors, F.lit(None).cast("string")))


def _with_foreign_key_error(
    df: DataFrame, field: Field, parent_keys: DataFrame
) -> DataFrame:
    """Set ``error`` on otherwise valid rows whose non-null ``field`` is not in ``parent_keys``."""
    joined = null_safe_join(
        df,
        parent_keys.distinct().withColumn("_known", F.lit(True)),
        [field.name],
        "left",
    )
    error = F.when(
        F.isnotnull(field.name) & F.isnull("_known"),
        f"{field.name} is not in {field.parent[0]}",
    )
    return joined.withColumn("error", F.coalesce("error", error)).drop("_known")


def _with_self_reference_error(
    df: DataFrame, field: Field, existing_keys: DataFrame
) -> DataFrame:
    """Validate a self-referencing foreign key against ``existing_keys`` and the valid rows of ``df``.

    Errors cascade to descendants, one level per iteration.
    """
    error_count = None
    while True:
        parent_keys = existing_keys.union(
            df.filter("error IS NULL").select(field.parent[1])
        )
        df = checkpoint_to_shared_dir(_with_foreign_key_error(df, field, parent_keys))
        previous_count = error_count
        error_count = df.filter("error IS NOT NULL").count()
        if error_count == previous_count:
            return df


def _with_unique_key_error(
    df: DataFrame, existing: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Set ``error`` on otherwise valid rows whose ``key`` duplicates an existing row or an earlier valid row."""
    key_columns = {f"_key{index}": F.expr(expr) for index, expr in enumerate(key)}
    is_candidate = " AND ".join(
        ["error IS NULL", *[f"{expr} IS NOT NULL" for expr in key]]
    )
    first_occurrences = (
        df.filter(is_candidate)
        .withColumns(key_columns)
        .groupBy(*key_columns)
        .agg(F.min(order_by).alias(order_by))
    )
    accepted = first_occurrences.join(
        existing.withColumns(key_columns), list(key_columns), "left_anti"
    ).selectExpr(order_by, "true AS _wins")
    error = F.when(
        F.expr(f"{is_candidate} AND _wins IS NULL"), f"({', '.join(key)}) is not unique"
    )
    return (
        df.join(accepted, order_by, "left")
        .withColumn("error", error.otherwise(F.col("error")))
        .drop("_wins")
    )


def validate_rows(
    table: Table, df: DataFrame, read_table: TableReader, order_by: str
) -> DataFrame:
    """Add ``error`` with the first constraint of ``table`` that each incoming row violates, if any.

    Not-null, domain and foreign key constraints are checked first. Each unique key is then checked in turn
    on the rows that pass: an existing row takes precedence, then the first row by ``order_by``, which must
    be a unique column. Keys containing a null never conflict. A self-referencing foreign key must point to
    an existing row or a valid incoming row.
    """
    foreign_keys = [field for field in table.fields if field.parent]
    self_references = [field for field in foreign_keys if field.parent[0] == table.name]
    validated = _with_value_error(table, df)
    for field in foreign_keys:
        if field not in self_references:
            validated = _with_foreign_key_error(
                validated, field, _parent_keys(read_table, field)
            )
    for key in table.unique:
        validated = _with_unique_key_error(
            checkpoint_to_shared_dir(validated), read_table(table.name), key, order_by
        )
    for field in self_references:
        validated = _with_self_reference_error(
            validated, field, _parent_keys(read_table, field)
        )
    return validated


def find_reporting_rule_violations(
    values: DataFrame, variables: DataFrame, versions: DataFrame
) -> DataFrame:
    """Check reported values against their variable, version and type rules, returning one row per violation."""
    rules = {
        "nk_not_allowed": F.expr("valor_tipo = 'NK' AND NOT nke_permitido"),
        "not_editable": F.expr("origen = 'manual' AND NOT es_editable"),
        "year_outside_version": F.expr(
            "anho < anho_base_desde OR anho > anho_base_hasta"
        ),
        "stray_payload": has_unexpected_payload(),
    }
    restricted = variables.filter("NOT nke_permitido OR NOT es_editable")
    return (
        values.join(
            versions.select("version_id", "anho_base_desde", "anho_base_hasta"),
            "version_id",
            "left",
        )
        .join(
            restricted.select("variable_etf_id", "nke_permitido", "es_editable"),
            "variable_etf_id",
            "left",
        )
        .withColumn(
            "regla",
            F.explode(
                F.array(
                    *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
                )
            ),
        )
        .filter("regla IS NOT NULL")
        .select("valor_etf_id", "regla", "version_id")
    )
