"""Operations on text corpora that prepare data for training language models."""
