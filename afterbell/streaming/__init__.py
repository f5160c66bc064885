"""Structured Streaming jobs that update warehouse tables as new files arrive.

None of them uses a watermark, because restatements must be applied however late they arrive. Each
micro-batch reads and writes only the affected partitions. Merges are idempotent and
order-independent, so reprocessing a batch after a crash is safe.
"""
