"""Entity resolution for employee ids. A rehire gets a new id, so one person can have several.

Exact and fuzzy matching both link ids that share a *match key*. Each id is linked only to the minimum id
for that key, which avoids enumerating all pairs. Each connected component of the links is one person.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    levenshtein,
    lit,
    log2,
    regexp_extract,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.functions.dates import parse_date
from starmart.functions.text import trim_lower
from starmart.models.features import normalize_text
from starmart.operators.components import connected_components
from starmart.operators.joins import salted_join
from starmart.operators.salting import Salting, measure_skew_if_large
from starmart.sources.extracts import read_sources
from starmart.sources.source_set import Sources
from starmart.storage.scratch import Staged, stage
from starmart.warehouse.dimensions import EMPLOYEE_SOURCES, dim_employee
from starmart.warehouse.records import get_current_values

# A value shared by more ids than this is treated as a placeholder, such as a default email address.
MAX_IDS_PER_VALUE = 5


def resolve_exact_identities(
    employee_dim: DataFrame, max_ids: int = MAX_IDS_PER_VALUE
) -> DataFrame:
    """Group dimension rows that share an email, or a full name and birth date, ignoring case and surrounding spaces."""
    email = trim_lower("email")
    first_name = trim_lower("first_name")
    last_name = trim_lower("last_name")
    birth_date = col("birth_date").cast("string")
    match_keys = array(
        when(email.contains("@"), array(email)),
        when(
            (first_name != "") & (last_name != "") & birth_date.isNotNull(),
            array(first_name, last_name, birth_date),
        ),
    )
    employee_keys = employee_dim.select(
        "employee_id", explode(match_keys).alias("match_key")
    ).dropna()

    # max_ids + 1 rows per key are enough to detect a placeholder, and Spark applies that limit before the shuffle.
    key_window = Window.partitionBy("match_key")
    links = (
        employee_keys.withColumn(
            "place", row_number().over(key_window.orderBy("employee_id"))
        )
        .filter(col("place") <= max_ids + 1)
        .withColumns(
            {
                "holders": count("*").over(key_window),
                "least_id": F.min("employee_id").over(key_window),
            }
        )
        .filter(col("holders") <= max_ids)
    )
    return employee_dim.join(_assign_person_ids(links), "employee_id", "left").select(
        "employee_id",
        coalesce("person_id", "employee_id").alias("person_id"),
        coalesce("id_count", lit(1)).alias("id_count"),
    )


def same_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every employee id with the minimum id and id count of the person it belongs to."""
    return resolve_exact_identities(
        dim_employee(read_sources(spark, data_dir, EMPLOYEE_SOURCES))
    )


@dataclass(frozen=True)
class MatchField:
    """Per-field comparison parameters for Fellegi-Sunter (1969) match weights.

    For a true match, ``mistyped`` and ``changed`` are the probabilities of a typo and of a changed value.
    For a non-match, the probability of agreement is the value's frequency among other people plus ``rarest``,
    and a single-edit difference is ``neighbours`` times as likely. None of these depend on population size.
    """

    label: str
    mistyped: float
    changed: float
    rarest: float
    neighbours: float


FIELDS = {
    "first": MatchField(
        "first name", mistyped=0.05, changed=0.01, rarest=2e-4, neighbours=0.2
    ),
    "last": MatchField(
        "last name", mistyped=0.05, changed=0.1, rarest=2e-4, neighbours=0.2
    ),
    "born": MatchField(
        "birth date", mistyped=0.03, changed=0.01, rarest=7e-5, neighbours=30
    ),
    "mailbox": MatchField(
        "mailbox", mistyped=0.03, changed=0.4, rarest=1e-7, neighbours=1e5
    ),
}
# Blocking rules: records are compared if they agree on a rule's fields. The last field may differ by one edit.
MATCH_RULES = (
    ("first", "born", "last"),
    ("last", "born", "first"),
    ("first", "last", "born"),
    ("mailbox", "first"),
    ("mailbox", "born"),
    ("born", "first"),
)
# Minimum log2 likelihood ratio (match versus non-match) required to link two records.
MIN_MATCH_WEIGHT = 22.0

# Translation table from accented letters to their usual ASCII equivalents.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïłñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiilnoooooouuuuyy"


def resolve_fuzzy_identities(
    sources: Sources, min_weight: float = MIN_MATCH_WEIGHT
) -> DataFrame:
    """Return the ids in ``employees`` that probably match another id, with the ``evidence`` for each one's best match.

    Each record is compared on all four fields with the first record that shares its match key. Agreement on a
    rare value raises ``match_weight``, agreement on a placeholder adds little, and disagreement lowers it.
    """
    with stage(_build_identity_records(sources), rows=count("*")) as identities:
        records = _with_value_frequencies(
            identities.rows, identities.metrics["rows"]
        ).select(struct("*").alias("record"))
        blocked = records.select(
            "record", inline(array(*map(_blocking_key, MATCH_RULES)))
        ).dropna()
        with stage(blocked, rows=count("*")) as staged_blocks:
            candidates = _with_first_record(staged_blocks, "block").select(
                "record", "block", "near"
            )
            variants = candidates.withColumn(
                "variant", explode(_deletion_variant_hashes(col("near")))
            )
            staged_keys = stage(
                variants.select(
                    "record", xxhash64("block", "variant").alias("match_key")
                ),
                rows=count("*"),
            )
    with staged_keys:
        pairs = _with_first_record(staged_keys, "match_key").filter(
            "record.employee_id > first_record.employee_id"
        )
        links = stage(
            _score_pairs(pairs.drop("match_key").distinct()).filter(
                col("match_weight") >= min_weight
            )
        ).rows
    endpoints = links.withColumn(
        "employee_id", explode(array("employee_id", "least_id"))
    )
    best_matches = endpoints.groupBy("employee_id").agg(
        F.max(struct("match_weight", "evidence")).alias("best")
    )
    return (
        _assign_person_ids(links)
        .join(best_matches, "employee_id")
        .select(
            "employee_id", "person_id", "id_count", "best.evidence", "best.match_weight"
        )
    )


def fuzzy_person_match(
    spark: SparkSession, data_dir: str, min_weight: float = MIN_MATCH_WEIGHT
) -> DataFrame:
    """Find ids that probably belong to the same person despite typos, surname changes and new email addresses."""
    return resolve_fuzzy_identities(
        read_sources(spark, data_dir, EMPLOYEE_SOURCES), min_weight
    )


def _assign_person_ids(links: DataFrame) -> DataFrame:
    components = connected_components(links, "employee_id", "least_id")
    return components.select("node", "component", "component_size").toDF(
        "employee_id", "person_id", "id_count"
    )


def _build_identity_records(sources: Sources) -> DataFrame:
    """For each id in ``employees``, return all historical names, and all mailboxes paired with the current name."""
    personal = sources.optional("employee_personal")
    personal_cols = ("first_name", "last_name", "birth_date")
    emails = (
        sources.optional("employee_contact")
        .select("employee_id", "email")
        .filter(col("email").contains("@"))
    )
    emails_with_names = salted_join(
        emails,
        get_current_values(personal, "employee_id", *personal_cols),
        "employee_id",
        "inner",
        Salting.measure(emails, "employee_id"),
    )
    records = emails_with_names.unionByName(
        personal.select("employee_id", *personal_cols), allowMissingColumns=True
    )
    text_cols = {
        "first": "first_name",
        "last": "last_name",
        "mailbox": regexp_extract("email", "^[^+@]*", 0),
    }
    identities = records.select(
        "employee_id",
        *(
            translate(normalize_text(text), _ACCENTED_CHARS, _UNACCENTED_CHARS).alias(
                name
            )
            for name, text in text_cols.items()
        ),
        normalize_text(parse_date("birth_date").cast("string")).alias("born"),
    ).distinct()
    id_occurrences = personal.select("employee_id").union(emails.select("employee_id"))
    valid_ids = (
        sources.required("employees", "employee_id").select("employee_id").distinct()
    )
    return salted_join(
        identities,
        valid_ids,
        "employee_id",
        "inner",
        Salting.measure(id_occurrences, "employee_id"),
    )


def _with_value_frequencies(identities: DataFrame, row_count: int) -> DataFrame:
    """Add ``<field>_share``, the fraction of employees with the same value, excluding the two being compared."""
    result = identities
    employee_count = identities.select("employee_id").distinct().count()
    for name in FIELDS:
        other_count = greatest(count_distinct("employee_id") - 2, lit(0))
        frequencies = identities.groupBy(name).agg(
            (other_count / max(employee_count, 1)).alias(f"{name}_share")
        )
        result = salted_join(
            result,
            frequencies,
            name,
            "left",
            measure_skew_if_large(identities, name, row_count),
        )
    return result


def _blocking_key(rule: tuple[str, ...]) -> Column:
    """Return a rule's ``block`` hash and fuzzy-matched ``near`` field. Each is null if a field it uses is missing."""
    *exact_cols, fuzzy_col = (col("record")[name] for name in rule)
    block = when(
        concat(*exact_cols).isNotNull(), xxhash64(lit(" ".join(rule)), *exact_cols)
    )
    return struct(block.alias("block"), fuzzy_col.alias("near"))


def _with_first_record(records: Staged, key: str) -> DataFrame:
    """Keep records whose key is shared by multiple ids, and add the key's lowest-id record as ``first_record``."""
    employee_id = col("record.employee_id")
    first_record = F.min(struct(employee_id, "record"))["record"].alias("first_record")
    key_summary = records.rows.groupBy(key).agg(
        first_record, F.max(employee_id).alias("greatest_id")
    )
    shared_keys = key_summary.filter("first_record.employee_id < greatest_id").drop(
        "greatest_id"
    )
    return salted_join(
        records.rows,
        shared_keys,
        key,
        "inner",
        measure_skew_if_large(records.rows, key, records.metrics["rows"]),
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Return the ids, ``match_weight`` and ``evidence`` for each ``record`` and ``first_record`` pair."""
    weights, evidence = [], []
    for name, field in FIELDS.items():
        left, right = (col(side)[name] for side in ("record", "first_record"))
        frequency = (
            greatest(f"record.{name}_share", f"first_record.{name}_share")
            + field.rarest
        )
        is_typo = _is_single_edit(left, right)
        likelihood_ratio = (
            when(left == right, (1 - field.mistyped - field.changed) / frequency)
            .when(
                is_typo,
                greatest(
                    field.mistyped / (frequency * field.neighbours), lit(field.changed)
                ),
            )
            .when(left != right, field.changed)
        )
        weights.append(zeroifnull(log2(likelihood_ratio)))
        evidence.append(
            when(left == right, field.label).when(is_typo, f"similar {field.label}")
        )
    return pairs.select(
        "record.employee_id",
        col("first_record.employee_id").alias("least_id"),
        F.round(sum(weights), 6).alias("match_weight"),
        concat_ws(", ", *evidence).alias("evidence"),
    )


def _is_single_edit(left: Column, right: Column) -> Column:
    """Check whether two strings differ by one inserted, deleted, substituted or transposed character."""
    distance = levenshtein(left, right, 2)
    return (distance == 1) | (distance == 2) & (
        sort_array(split(left, "")) == sort_array(split(right, ""))
    )


def _deletion_variant_hashes(text: Column) -> Column:
    """Hash a string and each of its single-character deletions. Strings one edit apart share a hash."""
    length = F.length(text)

    def hash_deletion_at(position: Column) -> Column:
        return xxhash64(
            concat(F.left(text, position - 1), text.substr(position + 1, length))
        )

    return array_distinct(transform(sequence(lit(0), length), hash_deletion_at))
