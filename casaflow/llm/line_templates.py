"""Remove boilerplate lines with log-parser-style template mining, using built-in Spark functions.

Obviously variable tokens (numbers, addresses) are masked. Each line is then routed through a fixed-depth parse tree,
first by token count and then by its leading tokens. Within a leaf, fields shared by many lines are constant and the
rest are variable, which gives the line its initial template. The line is then assigned to the sufficiently similar
template with the highest support in that leaf. Shared fields are counted instead of comparing lines pairwise, so the
result is independent of row order and no single task has to collect a large leaf.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, size, when

from casaflow.frames import (
    aggregate,
    with_columns_no_pushdown,
    null_safe_join,
    repartition_small_input,
    with_columns,
)
from casaflow.functions.sql import literal
from casaflow.llm.corpus import deduplicate_by_doc_id, texts, split_words
from casaflow.scratch import materialised, delete_materialised, short_lived_shuffles

# A leaf with more than this many fields across all its lines is aggregated by many tasks instead of one.
LARGE_LEAF_FIELDS = 500_000

WILDCARD = "<*>"
_VARIABLE_PATTERN = "[0-9@]"
_ALL_MASKED = f"tokens = array_repeat({literal(WILDCARD)}, size(tokens))"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and thresholds for recurring templates.

    A field is a single token, regardless of line length. A template requires `similarity_percent` of its fields to be
    constant, and at least `min_constant_fields` (or all fields, if it has fewer). A line matches a template in its leaf
    if it shares that many of the template's constant fields.
    """

    leading_tokens: int = 2
    similarity_percent: int = 60
    min_constant_fields: int = 4
    min_documents: int = 5


def _is_variable(text: str) -> str:
    return f"({text} RLIKE {literal(_VARIABLE_PATTERN)} OR contains({text}, '://'))"


def _tokenize(line: str) -> str:
    masked_expr = f"transform({split_words(line)}, token -> if({_is_variable('token')}, {literal(WILDCARD)}, token))"
    return f"if({_is_variable(line)}, {masked_expr}, {split_words(line)})"


def _parse_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the lines in leaves big enough for a template, with `leaf` and `fields` hashed.

    Lines with the same leaf and fields share a `variant`. The texts are scanned twice to avoid materialising the many
    lines whose leaf is too small. `is_large` flags lines in leaves with more than `LARGE_LEAF_FIELDS` fields.
    """
    lines = repartition_small_input(texts(docs), "doc_id").selectExpr(
        "doc_id", "xxhash64(text) AS content", "text"
    )
    lines = lines.selectExpr(
        "doc_id", "content", "posexplode(split(text, '\\n')) AS (line_no, line)"
    )
    lines = with_columns_no_pushdown(lines, tokens=_tokenize("line")).filter(
        "size(tokens) > 0"
    )
    leaf_expr = f"xxhash64(size(tokens), slice(tokens, 1, {tree.leading_tokens}))"
    # Wildcards alone don't imply similarity, so fully masked lines share a leaf only if their original words match.
    lines = with_columns(
        lines, leaf=f"if({_ALL_MASKED}, xxhash64({split_words('line')}), {leaf_expr})"
    )
    leaves = aggregate(
        lines,
        ["leaf"],
        n_lines="count(*)",
        is_large=f"sum(size(tokens)) > {LARGE_LEAF_FIELDS}",
    )
    leaves = materialised(
        leaves.filter(f"n_lines >= {tree.min_documents}").drop("n_lines"), "leaves"
    )
    candidates = null_safe_join(lines.drop("tokens"), leaves, ["leaf"])
    candidates = with_columns_no_pushdown(
        candidates, fields=f"transform({_tokenize('line')}, token -> hash(token))"
    )
    parsed = materialised(
        with_columns(candidates.drop("line"), variant="xxhash64(leaf, fields)"), "lines"
    )
    delete_materialised(leaves)
    return parsed


def _explode_cells(lines: DataFrame) -> DataFrame:
    """Explode each variant into one row per field. A `cell` is the hash of a field's leaf, position and value."""
    variants = aggregate(
        lines, ["variant", "leaf", "fields"], n_texts="count(DISTINCT content)"
    )
    cells = variants.selectExpr(
        "*", "size(fields) AS n_fields", "posexplode(fields) AS (field_no, field)"
    )
    return with_columns(cells, cell="xxhash64(leaf, field_no, field)").drop(
        "fields", "field"
    )


def _find_frequent_cells(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return each variant's `cells` that meet the minimum support, sorted by descending `support`.

    Shuffling one row per field costs several times the size of the text, and the larger the corpus, the more lines
    share a leaf by chance. Lines are therefore repartitioned by leaf before being exploded. Only large leaves are
    shuffled cell by cell, which spreads them across all tasks to avoid skew.
    """
    is_frequent = f"support >= {tree.min_documents}"
    small = _explode_cells(lines.filter("NOT is_large").repartition("leaf"))
    small = with_columns(
        small, support="sum(n_texts) OVER (PARTITION BY cell, leaf)"
    ).filter(is_frequent)
    large = _explode_cells(lines.filter("is_large"))
    large = null_safe_join(
        large,
        aggregate(large, ["cell"], support="sum(n_texts)").filter(is_frequent),
        ["cell"],
    )
    cells_expr = "sort_array(collect_list(struct(support, field_no, cell)), false)"
    # Including the leaf in the grouping keys avoids another shuffle for small leaves.
    small = aggregate(small, ["variant", "n_fields", "leaf"], cells=cells_expr).drop(
        "leaf"
    )
    return small.unionByName(
        aggregate(large, ["variant", "n_fields"], cells=cells_expr)
    )


def _derive_templates(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Derive each variant's initial `template` and its `constant` fields.

    A match requires `needed` of the variant's frequent `cells`. Variants with fewer can't match and are dropped.
    """
    frequent_cells = _find_frequent_cells(lines, tree)
    min_similar_expr = f"int(ceil(n_fields * {tree.similarity_percent} / 100))"
    needed = (
        f"greatest({min_similar_expr}, least(n_fields, {tree.min_constant_fields}))"
    )
    # A variable field can have frequent values too, but their support is far below that of the constant fields.
    generalised = frequent_cells.filter(f"size(cells) >= {needed}").selectExpr(
        "*",
        f"{needed} AS needed",
        f"filter(cells, c -> 2 * c.support > cells[{needed} - 1].support) AS constant",
    )
    return generalised.selectExpr(
        "variant",
        "needed",
        "cells.cell AS cells",
        "xxhash64(sort_array(constant.cell)) AS template",
        "constant.field_no AS constant",
        "constant.cell AS constant_cells",
    )


def _rank_templates(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Give each template an `example` line and a `rank`: most texts, then most constants, then earliest example."""
    example_expr = "min(struct(doc_id, line_no, variant))"
    templates = aggregate(
        lines, ["template"], n_texts="count(DISTINCT content)", example=example_expr
    )
    templates = with_columns(templates, variant="example.variant").join(
        variants.drop("template"), "variant"
    )
    rank = "struct(n_texts, size(constant) AS n_constant, ~example.doc_id AS doc, ~example.line_no AS line, template)"
    return templates.selectExpr(
        "template", "example", "constant", "constant_cells", f"{rank} AS rank"
    )


def _match_best_templates(variants: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the highest-ranked matching `template` for each `variant` that has a match.

    A match shares `needed` of the variant's cells, so its rank is bounded by the needed-th highest of those cells'
    top-ranked templates. That template is checked first, and overlaps with all of the cells' templates are counted only
    if it fails. This avoids pairwise comparison of near duplicates, which have roughly one template each.
    """
    variants = variants.select("variant", "needed", "cells")
    cell_exprs = ("variant", "needed", "explode(cells) AS cell")
    cell_ranks = templates.selectExpr("rank", "explode(constant_cells) AS cell")
    top_ranks = null_safe_join(
        variants.selectExpr(*cell_exprs),
        aggregate(cell_ranks, ["cell"], rank="max(rank)"),
        ["cell"],
    )
    bound = "get(sort_array(collect_list(rank), false), needed - 1).template"
    bounds = (
        aggregate(top_ranks, ["variant", "needed"], template=bound)
        .filter("template IS NOT NULL")
        .drop("needed")
    )
    checked = null_safe_join(
        variants.join(bounds, "variant"),
        templates.select("template", "constant_cells"),
        ["template"],
    )
    checked = with_columns(
        checked, fits="size(array_intersect(cells, constant_cells)) >= needed"
    )
    checked = materialised(checked.drop("constant_cells"), "tried-templates")

    pairs = null_safe_join(
        checked.filter("NOT fits").selectExpr(*cell_exprs), cell_ranks, ["cell"]
    )
    similar = aggregate(
        pairs, ["variant", "needed", "rank"], n_shared="count(*)"
    ).filter("n_shared >= needed")
    fallback_matches = aggregate(similar, ["variant"], template="max(rank).template")
    matches = materialised(
        checked.filter("fits")
        .select("variant", "template")
        .unionByName(fallback_matches),
        "matches",
    )
    delete_materialised(checked)
    return matches


def _find_template_lines(
    docs: DataFrame, tree: TemplateTreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the lines that match a recurring template, each with its best `template`, and the recurring templates."""
    parsed = _parse_lines(docs, tree)
    variants = materialised(_derive_templates(parsed, tree), "variants")
    assignments = null_safe_join(
        parsed.drop("leaf", "fields"),
        variants.select("variant", "template"),
        ["variant"],
    )
    assignments = materialised(assignments, "own-templates")
    delete_materialised(parsed)
    templates = materialised(_rank_templates(assignments, variants), "templates")

    # A line also counts towards its initial template, which must stay recurring even if some lines match a better one.
    merges = _match_best_templates(variants, templates)
    members = assignments.unionByName(
        null_safe_join(assignments.drop("template"), merges, ["variant"])
    )
    counts = aggregate(members, ["template"], n_documents="count(DISTINCT content)")
    recurring = templates.join(
        counts.filter(f"n_documents >= {tree.min_documents}"), "template"
    )
    recurring = materialised(recurring, "recurring-templates")

    # A line whose best template is below the threshold may still match a recurring one.
    matches = _match_best_templates(variants, recurring)
    lines = null_safe_join(
        assignments.select("doc_id", "line_no", "variant"), matches, ["variant"]
    )
    lines = materialised(lines.drop("variant"), "template-lines")
    for intermediate in (variants, assignments, templates, merges, matches):
        delete_materialised(intermediate)
    return lines, recurring


def recurring_templates(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return the wildcard `pattern` and `n_documents` of each template that `drop_template_lines` removes."""
    with short_lived_shuffles(docs.sparkSession):
        docs = deduplicate_by_doc_id(docs)
        lines, recurring = _find_template_lines(docs, tree)
    templates = recurring.join(lines.select("template").distinct(), "template")
    examples = templates.select("n_documents", "constant", "example.*").join(
        texts(docs).selectExpr(
            "doc_id", "posexplode(split(text, '\\n')) AS (line_no, line)"
        ),
        ["doc_id", "line_no"],
    )
    variable_positions_expr = "array_except(sequence(0, size(tokens) - 1), constant)"
    fields_expr = f"""sort_array(concat(
        transform(constant, i -> struct(i AS place, tokens[i] AS token)),
        transform({variable_positions_expr}, i -> struct(i AS place, {literal(WILDCARD)} AS token))
    )).token"""
    examples = with_columns_no_pushdown(examples, tokens=_tokenize("line"))
    examples = with_columns_no_pushdown(
        examples, tokens=f"if({_ALL_MASKED}, {split_words('line')}, tokens)"
    )
    return examples.selectExpr(
        f"array_join({fields_expr}, ' ') AS pattern", "n_documents"
    )


def _clean_documents(
    docs: DataFrame, tree: TemplateTreeConfig, keep_first: bool
) -> DataFrame:
    """Return each original row as a `document` struct, with its `dropped_lines` and cleaned `text`."""
    with short_lived_shuffles(docs.sparkSession):
        docs = deduplicate_by_doc_id(docs)
        lines, recurring = _find_template_lines(docs, tree)
    delete_materialised(recurring)
    if keep_first:
        first_docs = aggregate(lines, ["template"], first_doc_id="min(doc_id)")
        lines = null_safe_join(lines, first_docs, ["template"]).filter(
            "doc_id != first_doc_id"
        )
    dropped_lines = aggregate(
        lines, ["doc_id"], dropped_lines="sort_array(collect_list(line_no))"
    )
    df = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS document")
    # Most documents lose a line, so this side is soon too big to broadcast. A sort-merge join would spill all texts.
    df = df.join(dropped_lines.hint("shuffle_hash"), "doc_id", "left")
    df = with_columns_no_pushdown(
        df, lines="if(dropped_lines IS NULL, NULL, split(document.text, '\\n'))"
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped_lines), i -> lines[i])"
    return df.selectExpr(
        "doc_id",
        "document",
        "coalesce(dropped_lines, array()) AS dropped_lines",
        f"coalesce(array_join({remaining_lines_expr}, '\\n'), document.text, '') AS text",
    )


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines that match recurring templates, returning `doc_id`, `text` and zero-based `dropped_lines`.

    A template is recurring if it appears in at least `tree.min_documents` distinct texts, so exact duplicates of an
    article count once and don't make it boilerplate. With `keep_first`, each template's lines are retained in the
    document with the lowest `doc_id` that contains it.

    Rows with a null `doc_id` are dropped and the rest are deduplicated (see `deduplicate_by_doc_id`). Empty input gives
    empty output. Null text is treated as empty, and blank lines are preserved. A fully masked line is removed only if
    its exact words recur. Long texts and lines are not truncated. Other columns are ignored.
    """
    return _clean_documents(texts(docs), tree, keep_first).select(
        "doc_id", "text", "dropped_lines"
    )


def without_template_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Apply `drop_template_lines`, preserving all columns and dropping documents that lose all their words.

    If there is an `n_chars` column, it is recomputed for rows whose text changes.
    """
    df = with_columns_no_pushdown(_clean_documents(docs, tree, keep_first), text="text")
    is_changed = size("dropped_lines") > 0
    columns = {name: df["document"][name] for name in docs.columns}
    for name, value in {"text": col("text"), "n_chars": length("text")}.items():
        if name in columns:
            columns[name] = when(
                is_changed, value.cast(docs.schema[name].dataType)
            ).otherwise(columns[name])
    return df.filter(~is_changed | col("text").rlike(r"\S")).select(
        *(c.alias(name) for name, c in columns.items())
    )
