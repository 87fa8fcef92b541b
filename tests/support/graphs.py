"""In-memory reference implementations for validating the distributed graph algorithms."""

from collections import Counter

import numpy as np

from feedlens.plans.common_sql import ACCOUNTS
from tests.support.frames import run_sql


def load_follow_graph(data_dir):
    """Load the follow graph from ``data_dir``, mapping each account to its set of followees."""
    _, account_rows = run_sql(f"WITH {ACCOUNTS} SELECT username FROM account", data_dir)
    graph = {username: set() for (username,) in account_rows}
    for follower, followee in run_sql(f"WITH {ACCOUNTS} SELECT * FROM edges", data_dir)[
        1
    ]:
        graph[follower].add(followee)
    return dict(sorted(graph.items()))


def reverse_graph(graph):
    """Return a graph with the same nodes and every edge reversed."""
    reversed_graph = {node: set() for node in graph}
    for node, neighbours in graph.items():
        for neighbour in neighbours:
            reversed_graph[neighbour].add(node)
    return reversed_graph


def to_undirected(graph):
    """Map each node to the union of its incoming and outgoing neighbours."""
    return {
        node: predecessors | graph[node]
        for node, predecessors in reverse_graph(graph).items()
    }


def distances(graph, source):
    """Return the shortest path length from ``source`` to each reachable node, using BFS."""
    hop_counts, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node]:
            if neighbour not in hop_counts:
                hop_counts[neighbour] = hop_counts[node] + 1
                queue.append(neighbour)
    return hop_counts


def compute_personalized_pagerank(graph, seed_nodes, num_iterations):
    """Compute personalized PageRank, starting and restarting uniformly at ``seed_nodes``."""
    node_index = {node: index for index, node in enumerate(graph)}
    personalization = np.array(
        [(node in seed_nodes) / len(seed_nodes) for node in graph]
    )
    transitions = np.zeros((len(graph), len(graph)))
    for node, neighbours in graph.items():
        if neighbours:
            transitions[
                node_index[node], [node_index[neighbour] for neighbour in neighbours]
            ] = 1 / len(neighbours)
        else:
            transitions[node_index[node]] = personalization
    scores = personalization
    for _ in range(num_iterations):
        scores = 0.15 * personalization + 0.85 * scores @ transitions
    return dict(zip(graph, scores, strict=True))


def compute_core_numbers(graph):
    """Compute k-core numbers by repeatedly removing a node of minimum degree."""
    remaining = {node: set(neighbours) for node, neighbours in graph.items()}
    core_numbers, k = {}, 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_numbers[node] = k = max(k, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    return core_numbers


def compute_modularity(graph, membership):
    """Compute the modularity of ``membership``, a mapping from node to community."""
    edge_labels = [
        (membership[src], membership[dst])
        for src, neighbours in graph.items()
        for dst in neighbours
    ]
    volumes = Counter(src_label for src_label, _ in edge_labels)
    internal_count = sum(src_label == dst_label for src_label, dst_label in edge_labels)
    return internal_count / len(edge_labels) - sum(
        (volume / len(edge_labels)) ** 2 for volume in volumes.values()
    )


def detect_louvain_communities(graph):
    """Assign each node to a community using the sequential Louvain method."""
    membership = {node: node for node in graph}
    total_degree = sum(map(len, graph.values()))
    while True:
        coarse_graph = {label: Counter() for label in membership.values()}
        for node, neighbours in graph.items():
            coarse_graph[membership[node]].update(
                membership[neighbour] for neighbour in sorted(neighbours)
            )
        assignment = {node: node for node in coarse_graph}
        volumes = {
            node: neighbours.total() for node, neighbours in coarse_graph.items()
        }
        previous_assignment = None
        while previous_assignment != assignment:
            previous_assignment = dict(assignment)
            for node, neighbours in coarse_graph.items():
                volumes[assignment[node]] -= neighbours.total()
                weights = Counter({assignment[node]: 0})
                for neighbour, weight in neighbours.items():
                    weights[assignment[neighbour]] += weight * (neighbour != node)
                gains = {
                    target: w * total_degree - neighbours.total() * volumes[target]
                    for target, w in weights.items()
                }
                assignment[node] = max(gains, key=gains.get)
                volumes[assignment[node]] += neighbours.total()
        if len(set(assignment.values())) == len(assignment):
            return membership
        membership = {node: assignment[label] for node, label in membership.items()}
