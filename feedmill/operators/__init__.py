"""DataFrame-to-DataFrame operators for feeds, order books, messages, plant tags and waveforms."""
