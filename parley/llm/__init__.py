"""Operations on large text corpora: tokenising, cleaning, de-duplicating, scoring and archiving."""
