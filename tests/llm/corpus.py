"""Small test corpora. All texts are synthetic."""

import random

from chandlery.session import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row hash page word document node other bucket count size group kept component_id keep_id "
    "spans parts shard slot lane offset draw origin weight target position prediction score "
    "rank digest sketch fingerprint token_ids"
).split()


def documents(spark, texts, langs=None, sources=None):
    """Create a multi-partition documents DataFrame, using list indices or dict keys as IDs."""
    texts_by_id = texts if isinstance(texts, dict) else dict(enumerate(texts))
    langs = langs or [None] * len(texts_by_id)
    sources = sources or [None] * len(texts_by_id)
    rows = list(zip(texts_by_id, texts_by_id.values(), langs, sources, strict=True))
    return create_small_df(spark, rows, SCHEMA).repartition(3)


def words(count: int, seed, syllables=("ka", "lo", "mi", "ne", "su", "ta", "vo", "ri")):
    """Generate random words of three to five syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(3, 5))) for _ in range(count)]


def generate_text(count: int, seed, **options) -> str:
    return " ".join(words(count, seed, **options))


def collect_by_id(df) -> dict:
    """Collect rows as dicts keyed by `doc_id`, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
