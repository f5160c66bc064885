WITH market AS ${universe_snapshot}, days AS ${report_day} SELECT * FROM ${regimes}
