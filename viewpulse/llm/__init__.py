"""Operations for preparing text corpora as training data for language models."""
