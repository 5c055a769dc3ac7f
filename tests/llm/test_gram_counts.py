import numpy as np

from tripmosaic.llm.gram_counts import groups


def test_terms_differing_only_in_low_bits_are_grouped_in_ascending_order():
    rng = np.random.default_rng(0)
    terms = rng.choice([-(2**63), -20, 2**40, 2**63 - 40], 1_000) + rng.integers(
        40, size=1_000
    )
    unique_indices, group_ids = groups(terms)
    assert terms[unique_indices].tolist() == sorted(set(terms.tolist()))
    assert terms[unique_indices][group_ids].tolist() == terms.tolist()
