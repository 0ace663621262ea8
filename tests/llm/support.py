"""Test helpers for building small synthetic corpora and inspecting results."""

import re
from contextlib import redirect_stdout
from io import StringIO
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = """
    id row_id label score predicted sentences lang_pred fingerprint component_id vector copies bucket key
    host path rule verdict spans token_ids n_tokens trains draw count weight item_id kept coverage
    row rank n_features part digest words a e good shard header payload address size capture first
""".split()


def create_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from ``rows``, adding a dummy column for every name that could collide."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    dummy_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in table.column_names
    }
    return spark.createDataFrame(table).coalesce(2).withColumns(dummy_columns)


def prose(seed, num_words, alphabet="abcdefghiklmnoprstu", vocabulary=400):
    """Generate random text from a vocabulary that is seeded by ``alphabet`` and independent of ``seed``."""
    vocab_rng = Random(alphabet)
    vocab_words = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(vocabulary)
    ]
    return " ".join(Random(seed).choices(vocab_words, k=num_words))


def records(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in records(df)}


def read_sample_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_tables(folder, **dataframes):
    for name, df in dataframes.items():
        pq.write_table(df.toArrow(), f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(folder, table_names, sql):
    with duckdb.connect() as connection:
        for table in table_names.split():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def reference_connected_components(node_ids, edges):
    """Compute connected components by minimum-label propagation."""
    labels = {node_id: node_id for node_id in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle in the query plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
