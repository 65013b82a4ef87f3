"""Brute-force reference implementations of the operators, over rows of id and text or vector."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

NULL_ID_RANK = float("inf")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def component_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the smallest id in each row's connected component. `edges` are row index pairs."""
    components = [{i} for i in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for i in components[b]:
                components[i] = components[a]
    return [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]


def jaccard_links(
    rows: list[tuple], width: int, threshold: str
) -> tuple[list[int], list[tuple]]:
    """Return each row's distinct shingle count and the row index pairs that meet `threshold`."""
    shingles = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles.append({tuple(words[i : i + width]) for i in starts})
    min_similarity, edges = Fraction(threshold), []
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            edges.append((a, b))
    return list(map(len, shingles)), edges


def jaccard_groups(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    ids, (sizes, edges) = [doc_id for doc_id, _ in rows], jaccard_links(
        rows, width, threshold
    )
    return list(zip(ids, sizes, component_ids(ids, edges)))


def dedup_substrings(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's id, word count, removed word count and deduplicated text."""
    docs = [
        (NULL_ID_RANK if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank = defaultdict(lambda: NULL_ID_RANK)
    for rank, words in docs:
        for i in range(len(words) - window + 1):
            ngram = " ".join(words[i : i + window])
            min_rank[ngram] = min(min_rank[ngram], rank)
    result = []
    for (doc_id, _), (rank, words) in zip(rows, docs):
        removed = set()
        for i in range(len(words) - window + 1):
            if min_rank[" ".join(words[i : i + window])] < rank:
                removed.update(range(i, i + window))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        result.append((doc_id, len(words), len(removed), deduped_text))
    return result


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_length = next(
        (i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
        min(len(a), len(b)),
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def dedup_lines(rows: list[tuple], min_edit_length: float) -> list[tuple]:
    """Return each row's id and its text with duplicate lines removed. The ids must be distinct."""
    seen, result = set(), []
    for doc_id, text in sorted(
        rows, key=lambda row: NULL_ID_RANK if row[0] is None else row[0]
    ):
        deduped_lines = []
        for raw_line in (text or "").split("\n"):
            line = raw_line.strip(" \t\v\f\r")
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_edit_length
            )
            if not line or not (
                line in seen or any(within_one_edit(line, x) for x in candidates)
            ):
                deduped_lines.append(raw_line)
            seen.add(line)
        result.append((doc_id, None if text is None else "\n".join(deduped_lines)))
    return result


def _passes_luhn(digits: str) -> bool:
    doubled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_validated_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    ]
    return sorted(spans, key=lambda span: span[1])


def to_valid_vector(values: list | None) -> np.ndarray | None:
    if values is None or None in values:
        return None
    vector = np.array(values, np.float32).astype(float)
    return vector if np.isfinite(vector).all() and vector.any() else None


def top_k_inner_products(
    rows: list[tuple], query_ids: list[int], count: int
) -> dict[int, list[tuple]]:
    """Return the ids and inner products of each query's top `count` matches, excluding itself."""
    vectors = {
        row[0]: vector
        for row in rows
        if (vector := to_valid_vector(row[1])) is not None
    }
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    top_k = {}
    for query_id in set(query_ids) & set(ids):
        scored = zip(ids, (matrix * vectors[query_id]).sum(axis=1).tolist())
        candidates = [pair for pair in scored if pair[0] != query_id]
        top_k[query_id] = sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[
            :count
        ]
    return top_k


def cosine_groups(rows: list[tuple], threshold: float) -> list[tuple]:
    """Return each row's id, degree, component id and whether deduplication keeps it."""
    groups = defaultdict(dict)
    edges = []
    degrees = [0] * len(rows)
    for row_index, (_, values, label) in enumerate(rows):
        if label is not None and (vector := to_valid_vector(values)) is not None:
            groups[label, len(vector)][row_index] = vector / np.linalg.norm(vector)
    for group in groups.values():
        edges += [
            (a, b)
            for a, b in combinations(group, 2)
            if group[a] @ group[b] >= threshold
        ]
    for vertex in np.ravel(edges):
        degrees[vertex] += 1
    ids = [row[0] for row in rows]
    roots = component_ids(ids, edges)
    return [
        (vec_id, degree, root, vec_id == root)
        for vec_id, degree, root in zip(ids, degrees, roots)
    ]
