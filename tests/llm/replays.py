"""Pure Python reference implementations of Spark's xxhash64 and of data mixture sampling."""

from collections import Counter
from itertools import cycle

import xxhash

from tests.llm.samples import split_words


def spark_xxhash64(*values: bytes | int | str | None) -> int:
    """Hash each value using the previous hash as the seed. Ints hash as longs; nulls are skipped."""
    state = 42
    for value in values:
        if isinstance(value, int):
            value = value.to_bytes(8, "little", signed=True)
        elif isinstance(value, str):
            value = value.encode()
        if value is not None:
            state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def reference_mixture_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, cycle((3, 1, 2)))), {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(
            weights[source] for source in sources if source not in capped
        )
        allocations = {
            s: remaining_budget * weights[s] / total_weight
            for s in sources
            if s not in capped
        }
        newly_capped = {
            s: 2 * sizes[s] for s in allocations if allocations[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return allocations | capped
        capped |= newly_capped


def reference_mixture_ids(documents):
    """Return the ids the default mixture samples from ``(doc_id, text, source)`` rows, in order."""
    sizes, queues = Counter(), {}
    for doc_id, text, source in documents:
        shuffle_key = spark_xxhash64(bytes(4), doc_id, spark_xxhash64(source, text))
        queues.setdefault(source, []).append(
            (shuffle_key, doc_id, len(split_words(text)))
        )
        sizes[source] += len(split_words(text))
    targets = reference_mixture_targets(sizes)
    candidates = []
    for source in sorted(queues, key=lambda source: (source is None, source)):
        cumulative_size = 0
        for _, doc_id, size in sorted(queues[source]) * 2:
            if size and cumulative_size < targets[source]:
                cumulative_size += size
                candidates.append((cumulative_size / targets[source], doc_id, size))
    selected_ids = []
    remaining_budget = 1.5 * sizes.total()
    for _, doc_id, size in sorted(candidates, key=lambda candidate: candidate[0]):
        if size / 2 > remaining_budget:
            break
        selected_ids.append(doc_id)
        remaining_budget -= size
    return selected_ids
