"""A trained model as plain data: inputs, fitted steps, features, and either weights or trees."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import TYPE_CHECKING, NamedTuple

if TYPE_CHECKING:
    from scoreloom.features.steps import Step

# Maps each output type to its Spark SQL type.
OUTPUT_TYPES = {
    "Bool": "boolean",
    "Int32": "int",
    "Int64": "bigint",
    "Float32": "float",
    "Float64": "double",
    "Str": "string",
}
OUTPUT_KINDS = ("probability", "label", "place", "flag", "points")
# RawStr treats only null as missing. Time is a date or a UTC timestamp.
INPUT_TYPES = (*OUTPUT_TYPES, "RawStr", "Time")
TEXT_TYPES = ("Str", "RawStr")
INTERACTION_KINDS = ("total", "difference", "product", "ratio")
FEATURE_KINDS = ("plain", "lookup", "bins", *INTERACTION_KINDS)


class Input(NamedTuple):
    name: str
    type: str

    @property
    def is_number(self) -> bool:
        return self.type not in (*TEXT_TYPES, "Time")


class Output(NamedTuple):
    """A typed output declared by a model.

    ``kind`` selects the value: ``probability`` is the probability of ``class_name``, ``label`` the predicted class,
    ``place`` its index, ``flag`` whether it equals ``class_name``, and ``points`` the first margin times ``factor``,
    rounded down.
    """

    name: str
    type: str
    kind: str
    class_name: str | None = None
    factor: float | None = None


class Feature(NamedTuple):
    """A numeric feature derived from ``args``, which name inputs or columns added by the model's steps.

    ``plain`` passes the input through, ``lookup`` returns the code of the exactly matching level, and ``bins`` indexes
    ``codes`` by the number of cuts strictly below the input. The interaction kinds combine two inputs. A missing input
    or an unseen level yields ``fallback``; if that is None, the feature is missing.
    """

    name: str
    kind: str
    args: Sequence[str]
    levels: Sequence[str] = ()
    cuts: Sequence[float] = ()
    codes: Sequence[float] = ()
    fallback: float | None = None


class Weight(NamedTuple):
    """A linear term that adds ``weight * (feature - centre)`` to a margin."""

    margin: int
    feature: str
    weight: float
    centre: float = 0.0


class Node(NamedTuple):
    """A decision tree node.

    A split routes ``feature <= threshold`` to ``low_node``. A node without a feature is a leaf that adds to a margin.
    ``cover`` is the number of training rows that reached the node.
    """

    tree: int
    node: int
    margin: int
    feature: str | None = None
    threshold: float | None = None
    low_node: int | None = None
    high_node: int | None = None
    missing_node: int | None = None
    leaf: float | None = None
    cover: int = 1


Tree = dict[int, Node]
Path = tuple[Node, ...]


def iter_node_paths(tree: Tree) -> Iterator[Path]:
    """Yield the path from the root to each node, depth first."""
    stack = [(tree[0],)]
    while stack:
        path = stack.pop()
        yield path
        if path[-1].feature is not None:
            stack += [
                (*path, tree[path[-1].high_node]),
                (*path, tree[path[-1].low_node]),
            ]


@dataclass(frozen=True)
class Model:
    """A trained linear model or tree ensemble.

    Each margin is an intercept plus the weight or tree contributions, and ``link_kind`` maps margins to outputs:
    ``identity`` for regression, ``logistic`` for binary classification and ``softmax`` for one margin per class.
    ``steps`` are applied to the inputs first. Their tables stay distributed, so they support any cardinality.
    If ``outputs`` are declared, they replace the default of one double per class in scored tables and records.
    """

    model_id: str
    target_name: str
    link_kind: str
    classes: Sequence[str]
    inputs: Sequence[Input]
    features: Sequence[Feature]
    intercepts: Sequence[float]
    weights: Sequence[Weight] = field(default=(), repr=False)
    nodes: Sequence[Node] = field(default=(), repr=False)
    model_uuid: str = field(default_factory=lambda: str(uuid.uuid4()))
    created_time: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(tzinfo=None)
    )
    outputs: Sequence[Output] = ()
    steps: Sequence[Step] = field(default=(), repr=False, compare=False)

    def __post_init__(self) -> None:
        # Convert sequences to tuples so the model is immutable and compares equal after a save/load round trip.
        features = (
            Feature(name, kind, *map(tuple, lists), fallback)
            for name, kind, *lists, fallback in self.features
        )
        object.__setattr__(self, "features", tuple(features))
        for name in (
            "classes",
            "inputs",
            "intercepts",
            "weights",
            "nodes",
            "outputs",
            "steps",
        ):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        for error in self._problems():
            raise ValueError(f"model {self.model_id!r} is malformed: {error}")

    @property
    def input_names(self) -> list[str]:
        return [spec.name for spec in self.inputs]

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def output_names(self) -> list[str]:
        """Output column names: ``<target>.<class>`` in class order, or the target name for regression."""
        return [f"{self.target_name}.{label}" for label in self.classes] or [
            self.target_name
        ]

    def trees(self) -> list[Tree]:
        trees: dict[tuple[int, int], Tree] = {}
        for node in self.nodes:
            trees.setdefault((node.margin, node.tree), {})[node.node] = node
        return list(trees.values())

    def _problems(self) -> Iterator[str]:
        num_classes = len(self.classes)
        num_margins = len(self.intercepts)
        expected_shapes = {
            "identity": (0, 1),
            "logistic": (2, 1),
            "softmax": (max(num_classes, 2), num_classes),
        }
        if expected_shapes.get(self.link_kind) != (num_classes, num_margins):
            yield f"link {self.link_kind!r} doesn't fit {num_classes} classes and {num_margins} intercepts"
        if self.weights and self.nodes:
            yield "it has both weights and trees"
        for names in (self.input_names, self.feature_names):
            if not names or len(set(names)) < len(names):
                yield f"inputs and features need distinct names, got {names}"
        yield from (
            f"unknown input type {spec.type!r}"
            for spec in self.inputs
            if spec.type not in INPUT_TYPES
        )
        for feature in self.features:
            expected_code_count = {
                "lookup": len(feature.levels),
                "bins": len(feature.cuts) + 1,
            }.get(feature.kind, 0)
            if (
                feature.kind not in FEATURE_KINDS
                or len(feature.codes) != expected_code_count
            ):
                yield f"feature {feature.name!r} has an unknown kind or the wrong number of codes"
            if not self.steps and not set(feature.args) <= set(self.input_names):
                yield f"feature {feature.name!r} names an unknown input"
            if self.weights and feature.fallback is None:
                yield f"feature {feature.name!r} of a linear model has no fallback"
        if unknown := {
            component.feature for component in (*self.weights, *self.nodes)
        } - {None, *self.feature_names}:
            yield f"unknown features {sorted(unknown)}"
        for name, output_type, kind, class_name, factor in self.outputs:
            if output_type not in OUTPUT_TYPES or kind not in OUTPUT_KINDS:
                yield f"output {name!r} has the unknown type {output_type!r} or kind {kind!r}"
            if kind in ("probability", "flag") and class_name not in self.classes:
                yield f"output {name!r} names an unknown class"
            if factor is None if kind == "points" else not self.classes:
                yield f"output {name!r} lacks its factor, or the model has no classes for it"
