"""Brute-force reference implementations in plain Python, used to verify the library's results.

A model state is a dict ``{(side, id): (vector, grad_sq_sum)}``.
"""

import math
import struct
from collections import Counter, defaultdict

import numpy as np
import xxhash


def squared_distances(vector, matrix):
    return sum((matrix[:, dim] - value) ** 2 for dim, value in enumerate(vector))


def items_by_user(pairs):
    grouped = defaultdict(list)
    for user, item in pairs:
        grouped[user].append(item)
    return grouped


def filter_by_support(pairs, min_support=10):
    user_counts = Counter(u for u, _ in pairs)
    item_counts = Counter(i for _, i in pairs)
    return [
        (u, i)
        for u, i in pairs
        if user_counts[u] >= min_support and item_counts[i] >= min_support
    ]


def pairwise_distances(queries, candidates):
    """Return all squared distances as ``{query: {candidate: distance}}``."""
    matrix = np.array(list(candidates.values()))
    return {
        key: dict(zip(candidates, squared_distances(v, matrix).tolist()))
        for key, v in queries.items()
    }


def nearest(distances, excluded, k):
    """Return one query's ``k`` nearest non-excluded neighbours as ``(distance, candidate)``."""
    excluded = set(excluded)
    return sorted(
        (d, candidate)
        for candidate, d in distances.items()
        if candidate not in excluded
    )[:k]


def _iter_target_distances(known_items, targets, users, items):
    """Yield ``(user, item, distance, distances of negatives at least as close)`` per target row."""
    item_index = {item: n for n, item in enumerate(items)}
    matrix = np.array(list(items.values()))
    for user in targets.keys() & users.keys():
        distances = squared_distances(users[user], matrix)
        neg_dists = np.delete(
            distances, [item_index[item] for item in known_items[user] if item in items]
        )
        for item in filter(items.__contains__, targets[user]):
            pos_dist = distances[item_index[item]]
            yield user, item, pos_dist, neg_dists[neg_dists <= pos_dist]


def heldout_ranks(train, valid, users, items):
    """Return ``(user, item, rank)`` for each held-out row."""
    train_pairs = set(train)
    train_users = {user for user, _ in train}
    heldout = items_by_user(
        pair for pair in valid if pair not in train_pairs and pair[0] in train_users
    )
    target_distances = _iter_target_distances(
        items_by_user(train + valid), heldout, users, items
    )
    return [
        (user, item, len(neg_dists)) for user, item, _, neg_dists in target_distances
    ]


def score(train, valid, users, items):
    ranks = heldout_ranks(train, valid, users, items)
    gains = items_by_user((user, 1 / math.log2(rank + 2)) for user, _, rank in ranks)
    return np.mean([np.mean(user_gains) for user_gains in gains.values()])


def loss(train, users, items):
    positives = items_by_user(train)
    return np.mean(
        [
            (pos_dist - neg_dists.min(initial=pos_dist)) * math.log2(len(neg_dists) + 2)
            for _, _, pos_dist, neg_dists in _iter_target_distances(
                positives, positives, users, items
            )
        ]
    )


def train_step(state, batch, settings, frozen_side=None):
    """Return the state after one AdaGrad step on ``batch``.

    Each sample is ``(user, item, dropped_dims, [(candidate, dropped_dims), ...])``.
    """
    n_items = sum(side == "item" for side, _ in state)

    def masked_difference(user, item, dropped_dims):
        difference = state["user", user][0] - state["item", item][0]
        difference[list(dropped_dims)] = 0
        return difference

    gradients = defaultdict(lambda: np.zeros(settings.rank))
    for user, item, dropped_dims, candidates in batch:
        if ("user", user) not in state or ("item", item) not in state:
            continue
        pos_diff = masked_difference(user, item, dropped_dims)
        impostors = []
        for candidate, candidate_dropped_dims in candidates:
            if candidate != item and ("item", candidate) in state:
                neg_diff = masked_difference(user, candidate, candidate_dropped_dims)
                violation = (
                    settings.margin
                    + np.cumsum(pos_diff * pos_diff)[-1]
                    - np.cumsum(neg_diff * neg_diff)[-1]
                )
                if violation >= 0:
                    impostors.append((violation, candidate, neg_diff))
        if impostors:
            _, hardest_negative, neg_diff = max(
                impostors, key=lambda impostor: impostor[0]
            )
            weight = math.log2(n_items * len(impostors) // settings.n_candidates + 3)
            gradients["user", user] += 2 * weight * (pos_diff - neg_diff)
            gradients["item", item] -= 2 * weight * pos_diff
            gradients["item", hardest_negative] += 2 * weight * neg_diff

    new_state = dict(state)
    for key, (vector, grad_sq_sum) in state.items():
        if key[0] != frozen_side and (key[0] == "user" or key in gradients):
            grad_sq_sum = grad_sq_sum + gradients[key] @ gradients[key]
            if grad_sq_sum > 0:
                vector = vector - settings.step_size * gradients[key] / math.sqrt(
                    grad_sq_sum
                )
            if vector @ vector > settings.max_sq_norm:
                vector = vector * math.sqrt(settings.max_sq_norm / (vector @ vector))
            new_state[key] = vector, grad_sq_sum
    return new_state


def spark_hash(*keys):
    hash_value = 42
    for key in keys:
        data = key.encode() if isinstance(key, str) else struct.pack("<q", key)
        hash_value = xxhash.xxh64_intdigest(data, seed=hash_value)
    return hash_value


def split_mix(seed, n):
    """Return the ``n``-th output of the SplitMix64 generator."""
    bits = (seed + n * 0x9E3779B97F4A7C15) % 2**64
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB % 2**64
    return bits ^ bits >> 31


def uniform(*keys):
    return ((spark_hash(*keys) >> 12) + 0.5) / 2**52


def initial_state(pairs, settings):
    def draw_coordinate(side, key, dim):
        radius, angle = (
            uniform(settings.seed, salt, side == "item", key, dim)
            for salt in ("radius", "angle")
        )
        return 0.08 + 0.03 * math.sqrt(-2 * math.log(radius)) * math.cos(
            2 * math.pi * angle
        )

    ids = {("user", user) for user, _ in pairs} | {("item", item) for _, item in pairs}
    dims = range(settings.rank)
    return {
        key: (np.array([draw_coordinate(*key, dim) for dim in dims]), 0.0)
        for key in ids
    }


def draw_batch(pairs, state, settings, step_no):
    """Build a batch for ``train_step``, with one sample per pair."""
    catalog = sorted(key for side, key in state if side == "item")

    def random_bits(sample, slot):
        user, item, copy_no = sample
        key = spark_hash(settings.seed, "slots", step_no, user, item)
        return split_mix(split_mix(key, copy_no), slot + 1)

    def draw_dropped_dims(sample, slot):
        bits = random_bits(sample, slot)
        dims = range(settings.rank)
        draws = [bits * pow(0xF1357AEA2E62A9C5, dim + 1, 2**64) % 2**64 for dim in dims]
        return [dim for dim in dims if draws[dim] < settings.drop_rate * 2**64]

    def draw_candidate(sample, slot):
        return catalog[
            random_bits(sample, slot) * len(catalog) >> 64
        ], draw_dropped_dims(sample, slot)

    slots = range(1, settings.n_candidates + 1)
    samples = [
        (*pair, n + 1) for pair, count in Counter(pairs).items() for n in range(count)
    ]
    return [
        (*s[:2], draw_dropped_dims(s, 0), [draw_candidate(s, slot) for slot in slots])
        for s in samples
    ]


def sample_positives(pairs, settings, step_no):
    """Return the positive samples of one batch as ``(stratum, sample_no, user, item)``."""
    histories = items_by_user(sorted(pairs))
    n_samples = settings.stratum_samples(len(histories))
    samples = []
    for stratum, users in items_by_user(
        (u % settings.n_strata, u) for u in histories
    ).items():
        for n in range(n_samples):
            user = users[
                int(uniform(settings.seed, "user", step_no, stratum, n) * len(users))
            ]
            fraction = uniform(settings.seed, "row", step_no, stratum, n)
            item = histories[user][int(fraction * len(histories[user]))]
            samples.append((stratum, n, user, item))
    return samples


def fit(pairs, settings, start=None, frozen_side=None):
    state = initial_state(pairs, settings) | (start or {})
    for step_no in range(settings.epochs * settings.batches_per_epoch):
        positives = [
            sample[2:] for sample in sample_positives(pairs, settings, step_no)
        ]
        state = train_step(
            state,
            draw_batch(positives, state, settings, step_no),
            settings,
            frozen_side,
        )
    return state


def fit_daily(pairs_by_day, settings):
    state = {}
    for day, pairs in sorted(pairs_by_day.items()):
        state = initial_state(pairs, settings) | state
        state = train_step(state, draw_batch(pairs, state, settings, day), settings)
    return state


def fit_logged(state, samples, candidates, settings):
    """Replay the batches logged in the sample and candidate rows and return the final state."""
    candidates_by_sample = items_by_user(
        (row["sample_id"], (row["neg_id"], row["dropped"]))
        for row in sorted(candidates, key=lambda row: row["draw_no"])
    )
    batches = items_by_user(
        (
            row["batch_no"],
            (
                row["user_id"],
                row["item_id"],
                row["dropped"],
                candidates_by_sample[row["sample_id"]],
            ),
        )
        for row in samples
    )
    for batch_no in sorted(batches):
        state = train_step(state, batches[batch_no], settings)
    return state
