"""Structured Streaming jobs over the message log.

Every job reads the broker's envelope schema, admits each message once
(:class:`~logrules.streaming.ledger.MessageLedger`), and writes its outputs
per micro-batch into folders keyed by the batch id, so a replayed batch
replaces its own output and never touches another batch's. Checkpoints live
under the session's ``spark.checkpoint.dir``.
"""
