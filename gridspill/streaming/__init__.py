"""Incrementally update stored tables as files land.

Reports can arrive weeks late and must never be dropped, so no watermark could safely evict state. These streams are
therefore stateless: each micro-batch is merged into the affected weekly partitions of the stored table. The batch ID is
committed together with the table, so a batch that is replayed after a failure is applied exactly once.
"""
