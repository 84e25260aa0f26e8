-- Whether scene s starts in the usual window of point p.
s.start_ms >= p.t - 36000000 AND s.start_ms < p.t + 36000000
