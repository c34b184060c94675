"""Single-machine reference implementations of the graph algorithms, to validate the Spark jobs."""

import re
from collections import Counter, defaultdict

import numpy as np

from tests.tables import read_rows

Links = dict[str, list[str]]


def read_outlinks(data_dir: str) -> Links:
    return {
        page["url"]: list(page["outlinks"] or {})
        for page in read_rows(data_dir, "page_store")
    }


def host_of(url: str) -> str | None:
    match = re.search("://([^/?#:]*)", url)
    return match[1].lower() if match and match[1] else None


def get_nodes(links: Links) -> list[str]:
    return sorted(set(links).union(*links.values()))


def reverse_links(links: Links) -> Links:
    inlinks = defaultdict(list)
    for url, targets in links.items():
        for target in targets:
            inlinks[target].append(url)
    return inlinks


def bfs_distances(links: Links, seeds, max_depth: float = np.inf) -> dict[str, int]:
    distances, frontier, depth = dict.fromkeys(seeds, 0), set(seeds), 0
    while frontier and depth < max_depth:
        depth += 1
        frontier = {
            dst
            for url in frontier
            for dst in links.get(url, ())
            if dst not in distances
        }
        distances |= dict.fromkeys(frontier, depth)
    return distances


def expected_crawl_depths(links: Links, seeds) -> list[tuple]:
    depths = bfs_distances(links, set(seeds) & set(get_nodes(links)))
    inlinks = reverse_links(links)

    def get_parent(url):
        parents = [
            src for src in inlinks[url] if depths.get(src) == depths.get(url, 0) - 1
        ]
        return min(parents, default=None)

    return [(url, depths.get(url), get_parent(url)) for url in get_nodes(links)]


def expected_connected_components(links: Links) -> list[tuple]:
    inlinks = reverse_links(links)
    undirected_links = {
        url: [*links.get(url, ()), *inlinks[url]] for url in get_nodes(links)
    }
    rows = {}
    for url in get_nodes(links):
        if url not in rows:
            members = bfs_distances(undirected_links, [url])
            rows |= {member: (member, url, len(members)) for member in members}
    return list(rows.values())


def expected_strong_components(links: Links) -> list[tuple]:
    inlinks, rows = reverse_links(links), {}
    for url in get_nodes(links):
        if url not in rows:
            members = (
                bfs_distances(links, [url]).keys()
                & bfs_distances(inlinks, [url]).keys()
            )
            targets = {dst for member in members for dst in links.get(member, ())}
            is_sink = bool(targets) and targets <= members
            rows |= {member: (member, url, len(members), is_sink) for member in members}
    return list(rows.values())


def solve_exact_ranks(
    links: Links, jump_from_dead_ends: bool = False
) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system."""
    node_index = {url: i for i, url in enumerate(get_nodes(links))}
    n = len(node_index)
    transitions = np.zeros((n, n))
    for url, column in node_index.items():
        targets = set(links.get(url, ()))
        if targets:
            transitions[[node_index[target] for target in targets], column] = 1 / len(
                targets
            )
        elif jump_from_dead_ends:
            transitions[:, column] = 1 / n
    teleport = np.full(n, 0.15 / n if jump_from_dead_ends else 0.15)
    return dict(
        zip(
            node_index,
            np.linalg.solve(np.eye(n) - 0.85 * transitions, teleport).tolist(),
        )
    )


def get_cross_host_links(links: Links) -> list[tuple[str, str, str]]:
    """Return (source URL, source host, target host) for each link between different hosts."""
    edges = [
        (url, host_of(url), host_of(dst))
        for url, targets in links.items()
        for dst in targets
    ]
    return [(url, src, dst) for url, src, dst in edges if src and dst and src != dst]


def modularity(links: Links, community: dict[str, str]) -> float:
    edges = [
        (community[src], community[dst]) for _, src, dst in get_cross_host_links(links)
    ]
    volumes = Counter(endpoint for edge in edges for endpoint in edge)
    expected_fraction = sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    return sum(src == dst for src, dst in edges) / len(edges) - expected_fraction


def sequential_louvain(links: Links) -> dict[str, str]:
    """Assign each host a community using the Louvain method, moving one node at a time."""
    edges = [(src, dst) for _, src, dst in get_cross_host_links(links)]
    edges += [(dst, src) for src, dst in edges]
    host_to_node = {host: host for host, _ in edges}
    while True:
        weights = defaultdict(Counter)
        for src, dst in edges:
            weights[host_to_node[src]][host_to_node[dst]] += 1
        labels = {node: node for node in sorted(weights)}
        volumes, prev_labels = {node: weights[node].total() for node in labels}, None
        while prev_labels != labels:
            prev_labels = dict(labels)
            for node in labels:
                degree, label_weights = weights[node].total(), Counter(
                    {labels[node]: 0}
                )
                volumes[labels[node]] -= degree
                for neighbour, weight in weights[node].items():
                    label_weights[labels[neighbour]] += weight * (neighbour != node)
                labels[node] = max(
                    label_weights,
                    key=lambda label: label_weights[label] * len(edges)
                    - degree * volumes[label],
                )
                volumes[labels[node]] += degree
        if len(set(labels.values())) == len(labels):
            return host_to_node
        host_to_node = {host: labels[node] for host, node in host_to_node.items()}
