select p.segment_id, p.rank, p.segment_label, p.size, cast(s.avg_confidence as double) as avg_confidence, 'Send offer' as campaign_action
from {{pending_segments}} p join segment_log s on s.segment_id = p.segment_id where p.rank <= 10
