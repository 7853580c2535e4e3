"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

The operators read columns by name: `doc_id`, `text` and `source` for documents, `page_id`, `url` and `html` for pages,
`vec_id` and `embedding` for vectors. Other columns never affect a result. Where an operator passes them through, an
output column replaces an input column of the same name.

The rest of the library does not depend on this package.
"""
