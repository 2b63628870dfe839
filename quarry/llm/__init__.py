"""Operations on text corpora for training data: screening, extraction,
near-duplicate removal, mixing, tokenising and fingerprints."""
