"""DataFrame-to-DataFrame building blocks of the fulfilment jobs."""
