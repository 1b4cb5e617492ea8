"""Pure-Python reference implementation of node degrees and connected components."""


def degrees_and_components(ids: list, edges: list[tuple[int, int]]) -> list[tuple]:
    """Return each row's degree and the minimum non-null ID in its connected component."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    component_ids = [
        min((ids[n] for n in nodes if ids[n] is not None), default=None)
        for nodes in components
    ]
    return list(zip(degrees, component_ids))
