-- uses: training_segments
SELECT action_segment, count(*) AS customers,
       count(*) / (SELECT count(*) FROM training_segments) AS share,
       row_number() OVER (ORDER BY count(*) DESC, action_segment)::INTEGER AS size_rank
FROM training_segments
GROUP BY action_segment
