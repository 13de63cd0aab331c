"""Text preprocessing for language-model training. No other part of the library depends on it.

html_text    main-content extraction from web pages using tag-path ratios
toxicity     compression-based toxicity classification
quality      text statistics and robust outlier detection per language and source
simhash      near-duplicate clustering using the BK-trees in `bk_tree`
substrings   exact substring deduplication using difference-cover anchors
byte_bpe     byte-level BPE encoding and decoding
word_bpe     BPE from a `tokenizers` file, using contiguous rank arrays
packing      sequence packing for multiple context lengths
records      token files with checksums and an offset index
tool_calls   linking, ordering, validation and canonical JSON output for tool-call chat logs
top_k        exact inner-product search
lexical      ranked retrieval over an inverted index, using the score bounds in `max_score`
merkle       corpus manifests and row inclusion proofs
queries      entry points that run each of the above on a directory of tables

`batches`, `words`, `tokens` and `rows` contain shared utilities.
"""
