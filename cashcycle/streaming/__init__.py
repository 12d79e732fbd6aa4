"""Keep tables up to date as captures and invoices arrive.

Each ``start_*`` function returns a running query and stores everything needed to resume, including
the checkpoint, under its output folder. By default a query processes the available files and
stops; with an ``interval`` it keeps polling for new ones.

Rows may be duplicated or arbitrarily late, and none may be lost, so there are no watermarks and
state never expires. Use the RocksDB state store, as configured in :mod:`cashcycle.session`.
"""
