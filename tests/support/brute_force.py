"""Brute-force reference implementation of the model for small lists of (user, item, score) rows."""

import math
from collections import Counter, defaultdict
from itertools import combinations

from nearshelf.params import DEFAULT_PARAMS


def usable(rows):
    return [row for row in rows if None not in row and math.isfinite(row[2])]


def active(rows, params=DEFAULT_PARAMS):
    positive_counts = Counter(user for user, _, score in usable(rows) if score > 0)
    allowed_range = range(params.min_user_prefs, params.max_user_prefs + 1)
    return [row for row in usable(rows) if positive_counts[row[0]] in allowed_range]


def liked_items_by_user(rows):
    """Return the set of positively scored items for each user."""
    items_by_user = defaultdict(set)
    for user, item, score in usable(rows):
        if score > 0:
            items_by_user[user].add(item)
    return dict(items_by_user)


def cosines(rows, params=DEFAULT_PARAMS):
    """Return (item_a, item_b, cosine) rows by comparing all pairs of item vectors."""
    item_counts = Counter(item for _, item, _ in usable(rows))
    vectors = defaultdict(lambda: defaultdict(list))
    for user, item, score in active(rows, params):
        if item_counts[item] >= params.min_item_rows:
            vectors[item][user].append(score)
    sq_norms = {
        i: sum(x * x for scores in v.values() for x in scores)
        for i, v in vectors.items()
    }
    pairs = []
    for a, b in combinations(sorted(vectors), 2):
        shared = vectors[a].keys() & vectors[b].keys()
        if shared and sq_norms[a] and sq_norms[b]:
            dot = sum(
                sum({x * y for x in vectors[a][u] for y in vectors[b][u]})
                for u in shared
            )
            pairs.append((a, b, dot / math.sqrt(sq_norms[a] * sq_norms[b])))
    return [pair for pair in pairs if round(pair[2], 9) >= params.min_cosine]


def top_k_by_weight(weights, count):
    """Return (rank, key, weight) for the top ``count`` weights, breaking ties by smaller key."""
    keys = sorted(weights, key=lambda key: (-round(weights[key], 9), key))[:count]
    return [(rank, key, weights[key]) for rank, key in enumerate(keys, 1)]


def neighbours(rows, params=DEFAULT_PARAMS):
    adjacency = defaultdict(dict)
    for a, b, cosine in cosines(rows, params):
        adjacency[a][b] = adjacency[b][a] = cosine
    ranked = {
        item: top_k_by_weight(weights, params.max_neighbours)
        for item, weights in adjacency.items()
    }
    return [
        (i, rank, j, c / top_k[0][2])
        for i, top_k in ranked.items()
        for rank, j, c in top_k
    ]


def neighbour_maps(neighbour_rows):
    """Convert neighbour rows to {item: {neighbour: similarity}}."""
    similarities = defaultdict(dict)
    for item, _, neighbour, similarity in neighbour_rows:
        similarities[item][neighbour] = similarity
    return similarities


def recommendations(rows, params=DEFAULT_PARAMS):
    similarities = neighbour_maps(neighbours(rows, params))
    active_rows = active(rows, params)
    result = []
    for user in {row[0] for row in active_rows}:
        prefs = [
            (item, score) for row_user, item, score in active_rows if row_user == user
        ]
        ranked = [
            item
            for _, item in sorted((-score, item) for item, score in prefs if score > 0)
        ]
        profile, dropped = ranked[: params.profile_size], ranked[params.profile_size :]
        sources = {
            (i, 1.0 if params.boolean_data else s) for i, s in prefs if i not in dropped
        }
        candidates = {
            other for item, _ in sources for other in similarities[item]
        } - set(profile)
        scores = {
            c: sum(similarities[i].get(c, 0.0) * s for i, s in sources)
            for c in candidates
        }
        result += [
            (user, *entry)
            for entry in top_k_by_weight(scores, params.num_recommendations)
        ]
    return result
