"""Jobs that clean, judge and tokenise text corpora for language-model training."""
