"""Validate ad hoc SQL statements using their text and Spark's unresolved logical plan.

Parsing does not resolve names or open files, so a rejected statement has no side effects.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

from dealmart.errors import RefusedStatementError

# Keywords rejected anywhere in a statement, including inside string literals.
FORBIDDEN_KEYWORDS = (
    "attach",
    "detach",
    "pragma",
    "insert",
    "update",
    "delete",
    "drop",
    "create",
    "alter",
    "replace",
    "vacuum",
)

_FORBIDDEN_NODES = {
    "ScriptTransformation": "run scripts",
    "PlanWithUnresolvedIdentifier": "compute names",
    "ExpressionWithUnresolvedIdentifier": "compute names",
}
_REFLECTIVE_FUNCTIONS = ("reflect", "try_reflect", "java_method")
# Node types that reference an identifier, mapped to the method that returns its name parts.
_NAME_PARTS = {
    "UnresolvedRelation": "multipartIdentifier",
    "UnresolvedFunction": "nameParts",
    "UnresolvedTableValuedFunction": "name",
}
_LEAF_NODES = ("UnresolvedAttribute", "Literal")
_WILDCARD_NODES = ("UnresolvedStar", "UnresolvedRegex", "NaturalJoin")
# Projections need only the columns they reference; passthrough nodes also forward all the others.
_PROJECTION_NODES = ("Project", "Aggregate")
_PASSTHROUGH_NODES = ("Filter", "Join", "SubqueryAlias")
_SHAPES = {
    "org.apache.spark.sql.catalyst.plans.logical.LogicalPlan": "plan",
    "scala.collection.IterableOnce": "collection",
    "scala.Product": "product",
}


@dataclass
class _Node:
    kind: str
    is_plan: bool = False
    name: tuple[str, ...] = ()
    parts: list["_Node"] = field(default_factory=list)


def extract_words(statement: str) -> set[str]:
    """Return the statement's lowercased words, including those in strings and comments."""
    return set(re.findall(r"\w+", statement.lower()))


def validate_sql_text(statement: str) -> None:
    """Require a single SELECT statement that contains none of the `FORBIDDEN_KEYWORDS`."""
    if not re.match(r"select\s", statement.lower().lstrip()):
        raise RefusedStatementError("A statement must begin with SELECT.")
    if re.search(r";[^;]", statement):
        raise RefusedStatementError("Nothing may follow a semicolon.")
    if found := sorted(extract_words(statement).intersection(FORBIDDEN_KEYWORDS)):
        raise RefusedStatementError(
            f"A statement may not contain the word {found[0].upper()}."
        )


def _iterate_jvm(iterator: JavaObject) -> Iterator:
    while iterator.hasNext():
        yield iterator.next()


def _parse(spark: SparkSession, statement: str) -> _Node:
    """Parse a statement into a `_Node` tree, visiting every field so no subquery is missed."""
    gateway = spark.sparkContext._gateway
    shape_cache = {}

    def to_node(value: object) -> _Node:
        if not isinstance(value, JavaObject):
            return _Node("Value", name=(str(value).lower(),))
        kind = value.getClass().getSimpleName()
        if kind in _LEAF_NODES:
            return _Node(kind)
        if kind not in shape_cache:
            matches = (
                shape
                for cls, shape in _SHAPES.items()
                if is_instance_of(gateway, value, cls)
            )
            shape_cache[kind] = next(matches, None)
        node = _Node(kind, is_plan=shape_cache[kind] == "plan")
        if kind in _NAME_PARTS:
            name = getattr(value, _NAME_PARTS[kind])()
            node.name = tuple(part.lower() for part in _iterate_jvm(name.iterator()))
        if shape_cache[kind]:
            children = (
                value.iterator()
                if shape_cache[kind] == "collection"
                else value.productIterator()
            )
            node.parts = list(map(to_node, _iterate_jvm(children)))
        return node

    return to_node(spark._jsparkSession.sessionState().sqlParser().parsePlan(statement))


def _validate_node(node: _Node) -> None:
    if node.kind in _FORBIDDEN_NODES:
        raise RefusedStatementError(
            f"A statement may not {_FORBIDDEN_NODES[node.kind]}."
        )
    if len(node.name) > 1:
        raise RefusedStatementError(f"A statement may not reach {'.'.join(node.name)}.")
    if node.kind == "UnresolvedFunction" and node.name[0] in _REFLECTIVE_FUNCTIONS:
        raise RefusedStatementError("A statement may not call Java methods.")


def _is_count_star(node: _Node) -> bool:
    arguments = [argument.kind for group in node.parts for argument in group.parts]
    return node.name == ("count",) and arguments == ["UnresolvedStar"]


def _has_wildcard(node: _Node, in_subquery: bool = False) -> bool:
    """Return whether a plan node or any of its subqueries references columns implicitly."""
    if node.kind.startswith(_WILDCARD_NODES):
        return True
    include_plans = in_subquery or not node.is_plan
    children = (child for child in node.parts if include_plans or not child.is_plan)
    return not _is_count_star(node) and any(
        _has_wildcard(child, include_plans) for child in children
    )


def _walk_relations(
    node: _Node, cte_names: frozenset[str], needs_all_columns: bool
) -> Iterator[tuple[str, bool]]:
    """Validate a tree, yielding each relation name and whether all its columns may be needed."""
    _validate_node(node)
    if node.kind == "UnresolvedRelation" and node.name[0] not in cte_names:
        yield node.name[0], needs_all_columns
    if node.kind == "UnresolvedWith":
        body, ctes, is_recursive = node.parts
        for cte in ctes.parts:
            extended_names = cte_names.union(cte.parts[0].name)
            names_in_scope = (
                extended_names if is_recursive.name == ("true",) else cte_names
            )
            yield from _walk_relations(cte, names_in_scope, True)
            cte_names = extended_names
        yield from _walk_relations(body, cte_names, needs_all_columns)
        return
    can_prune = node.kind in _PROJECTION_NODES or (
        node.kind in _PASSTHROUGH_NODES and not needs_all_columns
    )
    for child in node.parts:
        yield from _walk_relations(
            child, cte_names, not can_prune or _has_wildcard(node)
        )


def validate_and_get_relations(spark: SparkSession, statement: str) -> dict[str, bool]:
    """Map each relation a statement reads to whether its columns may be referenced implicitly.

    Raises `RefusedStatementError` if the statement references a file, database or catalog, runs a
    script, calls Java methods or builds an identifier dynamically.
    """
    return dict(sorted(_walk_relations(_parse(spark, statement), frozenset(), True)))
