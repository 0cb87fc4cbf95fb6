-- The fields of study that count as computing.
SELECT unnest([
  'Computer science or software engineering',
  'Computer programming or Web development',
  'Computer engineering or electrical/electronics engineering',
  'Information technology, networking, or system administration'
]) AS major
