SELECT from_stop, to_stop, pairs, if(abs(b) < 1e-6, 0, b) AS slope,
       if(abs(a) < 1e-6, 0, a) AS intercept_sec
FROM (SELECT from_stop, to_stop, count(*) AS pairs,
             (pairs * sum(x * y) - sum(x) * sum(y)) / (pairs * sum(x * x) - sum(x) * sum(x)) AS b,
             avg(y) - b * avg(x) AS a
      FROM delay_pairs WHERE abs(x) <= 3600 AND abs(y) <= 3600
      GROUP BY from_stop, to_stop HAVING count(*) >= 10 AND count(DISTINCT x) > 1)
