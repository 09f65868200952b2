"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface:

* ``simhash`` - near-duplicate documents by fingerprint distance;
* ``mixing`` - copies per document so that sources meet target weights;
* ``rule_ensemble`` - a learned quality score compiled to column expressions;
* ``warc`` - writing and reading web archives, segmented records included;
* ``html_blocks`` - main text of raw pages;
* ``quality_rules`` - an ordered cascade of quality rules;
* ``sharding`` - stable assignment of documents to shards;
* ``token_counts`` - token counts under a given vocabulary;
* ``tool_calls`` - linking, checking and serialising tool calls of chats;
* ``decontamination`` - documents that hold or paraphrase benchmark passages;
* ``whitening`` - embeddings along their principal components, at unit variance;
* ``token_alignment`` - which tokens of two vocabularies cover the same bytes;
* ``secrets`` - credentials in texts, by known forms and by a learned network.

``queries`` applies them to a folder of tables. Python that runs on executors
works on Arrow batches; rows stay partitioned by Spark throughout.
"""
