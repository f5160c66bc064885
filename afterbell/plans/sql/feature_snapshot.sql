WITH days AS ${report_day} SELECT * FROM ${snapshots}
